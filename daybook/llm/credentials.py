"""Detect credentials and classify them as examples or live secrets using corpus-wide owner counts.

A key from a tutorial appears under many owners, while a leaked key appears only under the owner who
leaked it. This module uses only built-in Spark functions. A candidate's plaintext never leaves the
task that found it: only its digest and position are shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from daybook.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_on_document_key,
    document_key,
    text_or_empty,
)
from daybook.llm.groups import with_group_totals
from daybook.session import scratch_table


@dataclass(frozen=True)
class CredentialPattern:
    """A regex whose only capture group contains the secret and ends the match.

    Captures shorter than ``min_length`` are ignored. Matches of a ``speculative`` pattern are
    reported only if they are classified as live.
    """

    name: str
    pattern: str
    min_length: int
    speculative: bool = False


# Each pattern's matches are leftmost and non-overlapping. This order breaks ties on start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    CredentialPattern("access", r"(AKIA[A-Z0-9]+)", 18),
    CredentialPattern("hex", r"([0-9a-f]{16,})", 16),
    CredentialPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])(?=[\w+-]*\d[A-Za-z])([\w+-]+)",
        20,
        speculative=True,
    ),
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|(.)\1{5}"
)


def find_credentials(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    max_owners: int = 2,
    max_shared_repositories: int = 10,
) -> DataFrame:
    """Add ``findings``: each text's secrets, ordered by ``start``, then by ``CREDENTIAL_PATTERNS``.

    Each finding has a ``kind``, the secret's ``start`` and exclusive ``end`` offsets in code
    points, the ``match_start`` of the full match (the keyword, for an assignment), the counts of
    distinct ``repositories`` and ``owners`` with the same secret anywhere in the corpus, and a
    ``verdict``:

    - ``example``: found under more than ``max_owners`` owners, or under multiple owners in more
      than ``max_shared_repositories`` repositories. A secret with a single owner is never an
      example, however often it is used.
    - ``placeholder``: lacks letters or digits, or matches ``PLACEHOLDER_PATTERN``.
    - ``live``: anything else.

    Null counts as a regular value in ``repository_col`` and ``owner_col``. Null or empty texts have
    no findings, and long texts are scanned in full. Duplicate rows get the same findings, and a
    null id does not affect them. Empty input returns no rows. Other columns are passed through,
    except an existing ``findings`` column, which is replaced.
    """
    distinct_counts = [
        count_distinct("repository").alias("repositories"),
        count_distinct(struct("repository.owner")).alias("owners"),
    ]
    candidates = scratch_table(
        _find_candidate_secrets(docs, repository_col, owner_col), "credentials"
    )
    with_counts = with_group_totals(
        candidates, ["digest"], distinct_counts, spread_by="place"
    )

    owner_count = col("owners")
    is_example = (owner_count > max_owners) | (owner_count > 1) & (
        col("repositories") > max_shared_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("plausible"), "live")
        .otherwise("placeholder")
    )
    fields = [
        "kind",
        "start",
        "end",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    ]
    finding = struct(*fields).alias("finding")
    sorted_findings = sort_array(collect_set(struct("start", "rank", finding)))
    findings = (
        with_counts.withColumn("verdict", verdict)
        .filter(~col("speculative") | (col("verdict") == "live"))
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return join_on_document_key(docs, findings).withColumn(
        "findings", coalesce("findings", array())
    )


def _find_candidate_secrets(
    docs: DataFrame, repository_col: str, owner_col: str
) -> DataFrame:
    """Return one row per secret that meets its pattern's minimum length.

    Speculative matches contained in a non-speculative secret are dropped.
    """
    keyed_docs = docs.select(
        document_key(),
        struct(
            docs[owner_col].alias("owner"), docs[repository_col].alias("name")
        ).alias("repository"),
        text_or_empty().alias("text"),
    )
    matches = keyed_docs.select(
        DOCUMENT_KEY_COLUMN,
        "repository",
        inline(
            concat(
                *[
                    _extract_matches(rank, kind)
                    for rank, kind in enumerate(CREDENTIAL_PATTERNS)
                ]
            )
        ),
    )
    # Deduplicate first so that each window contains the matches of a single copy of the text.
    document_window = Window.partitionBy(DOCUMENT_KEY_COLUMN, "repository")
    pattern_window = Window.partitionBy(
        DOCUMENT_KEY_COLUMN, "repository", "rank"
    ).orderBy("number")
    non_speculative_end = when(~col("speculative"), col("end"))
    return (
        matches.distinct()
        .repartition(DOCUMENT_KEY_COLUMN, "repository")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .filter("long_enough")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn(
            "reach", F.max(non_speculative_end).over(document_window.orderBy("start"))
        )
        .filter(~col("speculative") | (coalesce("reach", lit(0)) < col("end")))
        .withColumn("place", xxhash64(DOCUMENT_KEY_COLUMN, "start"))
        .drop("number", "advance", "length", "match_length", "long_enough", "reach")
    )


def _extract_matches(rank: int, kind: CredentialPattern) -> Column:
    """Return an array of one pattern's matches in ``text``.

    No built-in function returns the offsets of all matches, so each match records an ``advance``
    instead: its length plus that of the preceding gap. Texts without a match are scanned only once.
    """
    pattern = lit(kind.pattern)

    def build_match_struct(match: Column, index: Column) -> Column:
        secret = match["secret"]
        is_plausible = (
            secret.rlike("[A-Za-z]")
            & secret.rlike("[0-9]")
            & ~secret.rlike(PLACEHOLDER_PATTERN)
        )
        return struct(
            lit(rank).alias("rank"),
            lit(kind.name).alias("kind"),
            lit(kind.speculative).alias("speculative"),
            index.alias("number"),
            (length(match["gap"]) + length(match["match"])).alias("advance"),
            length(secret).alias("length"),
            length(match["match"]).alias("match_length"),
            (length(secret) >= kind.min_length).alias("long_enough"),
            is_plausible.alias("plausible"),
            unhex(sha2(secret, 256)).alias("digest"),
        )

    segments = arrays_zip(
        split("text", kind.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("secret"),
    )
    matches = F.filter(segments, lambda segment: segment["match"].isNotNull())
    return when(
        regexp_like("text", pattern), transform(matches, build_match_struct)
    ).otherwise(array())
