"""Parse client hostnames and IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, split_part, substring_index, when

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"


def domain(host: Column) -> Column:
    """Return a host's last two labels, ``(address)`` for an IP, or ``(local)`` if unqualified."""
    return (
        when(host.contains(":") | host.rlike(r"^[0-9.]+\z"), "(address)")
        .when(~host.contains("."), "(local)")
        .otherwise(substring_index(host, ".", -2))
    )


def ipv4_to_long(host: Column) -> Column:
    """Convert a dotted IPv4 address to a bigint. Return null for any other host."""
    address = lit(0)
    for octet_index in range(1, 5):
        address = address * 256 + split_part(host, lit("."), lit(octet_index)).try_cast(
            "bigint"
        )
    return when(host.rlike(_IPV4), address)
