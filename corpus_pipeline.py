"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is materialized as Parquet, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns.

Null text is treated as empty, and empty input produces empty output. Rows with a null id are scored
and packed, but cannot be compared with other rows, so the intermediate stages pass them through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, when

from logwake.llm import quality
from logwake.llm.batches import small_batches
from logwake.llm.decontamination import drop_contaminated, with_item_lines
from logwake.llm.line_dedup import remove_duplicate_lines
from logwake.llm.lookups import wrap_rows, unwrap_rows
from logwake.llm.near_duplicates import drop_near_duplicates
from logwake.llm.packing import assemble_sequences, pack_documents
from logwake.llm.tables import read_benchmark, read_documents, read_labels
from logwake.primitives.filters import with_pushdown_barrier
from logwake.session import build_session
from logwake.sources.scratch import materialize, short_lived_shuffles


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely to be junk or toxic than clean. Keep all if there are no labels."""
    model = quality.fit_quality_model(
        docs, quality.labels_to_grades(read_labels(spark, sf_dir))
    )
    # The batch size is read at execution time, so scoring must run inside this context.
    with small_batches(spark):
        return materialize(quality.drop_low_quality(docs, model))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents that become blank."""
    metadata = col("row").withField("text", lit("")).alias("row")
    cleaned = remove_duplicate_lines(
        wrap_rows(docs).select("row.doc_id", "row.text", metadata)
    )
    is_changed = col("n_lines_removed") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(is_changed, length).otherwise(
            col("row.n_chars")
        )
    cleaned = with_pushdown_barrier(cleaned, "text")
    return unwrap_rows(
        cleaned.filter(~is_changed | col("text").rlike(r"\S")), **updated_columns
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row from each group of exact or near-duplicate documents."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    return drop_contaminated(docs, with_item_lines(read_benchmark(spark, sf_dir)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments of full-length sequences, with checksums."""
    segments = pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]
_MATERIALIZING_STAGES = {filter_by_quality}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        stage_output = stage(spark, docs, sf_dir)
        # A stage may shuffle the whole corpus, so its shuffle files must not outlive it.
        with short_lived_shuffles(spark):
            docs = (
                stage_output
                if stage in _MATERIALIZING_STAGES
                else materialize(stage_output)
            )
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the padded training sequences of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
