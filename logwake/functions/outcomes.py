"""Row predicates for the request table. A null status matches none of them."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

from logwake.functions import urls

OK = 200
PARTIAL_CONTENT = 206
NOT_MODIFIED = 304
NOT_FOUND = 404


def is_ok() -> Column:
    """Match 200 OK responses."""
    return col("status") == OK


def is_not_found() -> Column:
    """Match 404 Not Found responses."""
    return col("status") == NOT_FOUND


def in_status_class(*status_classes: int) -> Column:
    """Match responses in any of the given status classes, e.g. 4 for 4xx."""
    return floor(col("status") / 100).isin(*status_classes)


def is_served() -> Column:
    """Match successful (2xx) and redirection (3xx) responses."""
    return in_status_class(2, 3)


def is_server_error() -> Column:
    """Match server error (5xx) responses."""
    return in_status_class(5)


def is_page_view() -> Column:
    """Match directory indexes and HTML files served in full (200) or from client cache (304)."""
    page = urls.file_path(col("path"))
    return col("status").isin(OK, NOT_MODIFIED) & (
        page.endswith("/") | page.endswith(".html")
    )


def is_document_download() -> Column:
    """Match full (200) and partial (206) PDF downloads."""
    return col("status").isin(OK, PARTIAL_CONTENT) & urls.file_path(
        col("path")
    ).endswith(".pdf")
