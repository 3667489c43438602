"""Allow or block URLs by host and path rules, without joining the pages to the rules."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.once import with_column_no_inline
from chatpulse.llm.bloom_cascade import MAX_CASCADE_BYTES, build_bounded_cascades
from chatpulse.scratch import checkpoint

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A key is a rule prefixed with its verdict. Both verdicts have the same length.
_VERDICTS, _VERDICT_LENGTH = ("block", "allow"), 5


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule`` and a ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. A rule's path must be
    null, empty or start with a slash. Invalid rules, including those without a host, are ignored.
    The longest match takes precedence, then the longer host, then block. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to a slash, ``?`` or ``#``, with A to Z lowercased. The
    path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Existing
    columns with any of the four output names are overwritten.

    Rules are looked up in a Bloom filter cascade whose universe contains every rule that could
    match a page, so the verdicts are exact. ``pages`` is read twice and must return the same URLs
    both times. Keys that need more than ``max_bytes`` are partitioned across several cascades. Each
    extra cascade costs a pass and a checkpoint of ``pages``, so that executors hold one at a time.
    """
    path = F.coalesce("path", F.lit(""))
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"), path.alias("path"), "verdict"
    ).filter(
        (F.col("host") != "")
        & ~F.col("host").contains("/")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isin(*_VERDICTS)
    )
    label_counts, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    candidate_keys = _candidate_rule_keys(label_counts, path_lengths)
    cascades = build_bounded_cascades(
        rules.select(F.concat("verdict", "host", "path").alias("key")),
        parsed_pages.select(F.explode(candidate_keys).alias("key")),
        max_bytes,
    )
    # Until the final projection, "rule" holds the remaining candidate keys in precedence order.
    candidates_df = with_column_no_inline(parsed_pages, "rule", candidate_keys)
    for pass_index, (key_partition, cascade) in enumerate(cascades):
        if pass_index:
            candidates_df = checkpoint(candidates_df)
        cascade_keys = F.filter("rule", key_partition.holds)
        eliminated_keys = F.array_except(
            cascade_keys,
            F.array(cascade.first_listed(pages.sparkSession)(cascade_keys)),
        )
        candidates_df = candidates_df.withColumn(
            "rule", F.array_except("rule", eliminated_keys)
        )
    best_match = F.get("rule", 0)
    return candidates_df.withColumns(
        {
            "rule": F.substr(best_match, F.lit(_VERDICT_LENGTH + 1)),
            "verdict": F.coalesce(
                F.left(best_match, F.lit(_VERDICT_LENGTH)), F.lit(default)
            ),
        }
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build the keys of all rules that could match a URL, in precedence order.

    Only the given host label counts and path lengths are considered.
    """
    counts, lengths = (
        F.lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    host_labels = F.split("host", r"\.")
    counts = F.filter(counts, lambda n_labels: n_labels <= F.size(host_labels))
    host_suffixes = F.transform(
        counts,
        lambda n_labels: F.array_join(F.slice(host_labels, -n_labels, n_labels), "."),
    )
    path_prefixes = F.transform(lengths, lambda length: F.left("path", length))

    def build_candidate(host: Column, path: Column) -> Column:
        rule = F.concat(host, path)
        return F.struct(-F.length(rule), -F.length(host), rule.alias("rule"))

    def build_keys(candidate: Column) -> Column:
        return F.array(
            *(F.concat(F.lit(verdict), candidate["rule"]) for verdict in _VERDICTS)
        )

    candidates = F.transform(
        host_suffixes,
        lambda host: F.transform(
            path_prefixes, lambda path: build_candidate(host, path)
        ),
    )
    return F.flatten(F.transform(F.sort_array(F.flatten(candidates)), build_keys))
