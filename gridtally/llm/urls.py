"""Column expressions for URLs. All of them tolerate null and malformed input."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName
from gridtally.llm.text import ascii_lower, bind_once, null_to_empty

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETERS = "utm_[a-z]+|fbclid|gclid|msclkid"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def host(url: ColumnOrName) -> Column:
    """Extract the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def path(url: ColumnOrName) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no host component."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def extract_suffix_and_domain(
    host_col: Column, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Extract a host's public ``suffix`` and registered ``domain``, ignoring user info and port.

    The suffix is the longest match in ``suffixes``, falling back to the last label. For an IP
    address, the domain is the address itself and the suffix is empty.
    """

    def split_hostname(hostname: Column) -> Column:
        suffix_depth = F.lit(1)
        for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
            candidates = [
                suffix for suffix in suffixes if suffix.count(".") + 1 == n_labels
            ]
            is_listed = F.substring_index(hostname, ".", -n_labels).isin(candidates)
            suffix_depth = F.when(is_listed, n_labels).otherwise(suffix_depth)

        def get_last_labels(n_labels: Column) -> Column:
            return F.call_function("substring_index", hostname, F.lit("."), -n_labels)

        is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
        return F.struct(
            F.when(is_ip_address, "")
            .otherwise(get_last_labels(suffix_depth))
            .alias("suffix"),
            F.when(is_ip_address, hostname)
            .otherwise(get_last_labels(suffix_depth + 1))
            .alias("domain"),
        )

    return bind_once(
        F.regexp_replace(host_col, r"^.*@|\.?(:[0-9]*)?\z", ""), split_hostname
    )


def canonicalize_url(url: ColumnOrName) -> Column:
    """Normalize a URL to its canonical form. Returns null for null or blank input.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts query parameters.
    Removes enclosing angle brackets, default ports, tracking parameters and the fragment.
    """

    def normalize(stripped_url: Column) -> Column:
        origin, url_path, query = (
            F.regexp_extract(
                stripped_url, r"(?s)^([^:/?]+://[^/?]*)([^?]*)\??(.*)", group
            )
            for group in (1, 2, 3)
        )
        origin = F.regexp_replace(
            F.lower(origin), r"^(http:.*):80\z|^(https:.*):443\z", "$1$2"
        )
        query_params = F.filter(
            F.split(query, "&"),
            lambda param: ~param.rlike(rf"^(({TRACKING_PARAMETERS})(=|\z)|\z)"),
        )
        query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
        base_url = F.concat(origin, F.regexp_replace(url_path, r"^\z", "/"))
        return F.when(
            stripped_url.rlike("^[^:/?]+://"), F.concat_ws("?", base_url, query)
        ).when(stripped_url != "", stripped_url)

    return bind_once(F.regexp_replace(F.trim(url), r"(?s)^<|>\z|#.*", ""), normalize)
