"""Credentials in documents, judged by how many owners publish them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecast.llm.spans import match_spans, spans_text, tagged
from sitecast.llm.storage import stored

# Assignments to a telling name (the value is group 2), cloud access keys, long runs of lower-case hex digits.
ASSIGNMENT = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_DIGITS = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# Unnamed tokens: long runs of key characters. Only those that mix cases and digits and belong to few owners count.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{28,}+"

NAME = r"^[A-Za-z_][A-Za-z0-9_-]*+=(?=[^=])"  # before an unnamed token's value


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


def _credential(span: Column) -> Column:
    """What a span holds without the name it is assigned to, so that it is the same under every name and spelling."""
    return (
        F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNMENT, 2))
        .when(span["kind"] == "opaque", F.regexp_replace(span["value"], NAME, ""))
        .otherwise(span["value"])
    )


def candidates(text: Column) -> Column:
    """Every credential candidate of a text: spans of kind assign, access, hex and opaque."""
    return F.concat(
        tagged(
            match_spans(
                text, ASSIGNMENT, "(?i)passw|secret|token|api_?key", lambda v: F.length(v) >= 6, group=2
            ),
            "assign",
            0,
        ),
        tagged(match_spans(text, ACCESS_KEY, "AKIA"), "access", 1),
        tagged(match_spans(text, HEX_DIGITS), "hex", 2),
        tagged(match_spans(text, OPAQUE, None, _mixed), "opaque", 3),
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository: Column | None = None,
    owner: Column | None = None,
    few_owners: int = 3,
) -> DataFrame:
    """Credentials of every document with a verdict from the whole corpus.

    Each candidate's value is hashed and counted over the distinct repositories and owners that
    publish it in documents of their own: copies of one document speak for one owner, as a leak
    that was copied is still a leak. A document that holds nothing but the value is not taken for
    a copy. A value that more than `few_owners` owners publish is a widely copied example; the rest
    look live. Candidates of a known format are always reported; unnamed (opaque) tokens
    only if they look live and lie outside the others.

    Returns one row per input row: doc_id, `secrets`, an array of (start, rank, end, kind,
    live, repositories, owners) by start and then kind, positions in code points. Null and
    empty texts have none. A null repository or owner counts as one value of its own.
    Repeated rows are reported one by one. Other columns are ignored.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            F.coalesce(F.xxhash64(repository if repository is not None else F.col("source")), F.lit(0)).alias("repository"),
            F.coalesce(F.xxhash64(owner if owner is not None else F.col("source")), F.lit(0)).alias("owner"),
            F.xxhash64(text_col).alias("document"),
            F.length(F.trim(text_col)).alias("size"),
            F.transform(
                candidates(F.coalesce(F.col(text_col), F.lit(""))),
                lambda s: F.struct(
                    s["start"].alias("start"),
                    s["rank"].alias("rank"),
                    s["end"].alias("end"),
                    s["kind"].alias("kind"),
                    F.sha2(_credential(s), 256).alias("hash"),
                ),
            ).alias("found"),
        ),
        "secret-candidates",
    )
    found = rows.filter(F.size("found") > 0).select("row", "repository", "owner", "document", "size", F.explode("found").alias("s"))
    bare = F.col("s.end") - F.col("s.start") == F.col("size")
    publisher = F.struct("owner", "repository")
    spread = (
        found.select("s.hash", "repository", "owner", F.when(bare, F.xxhash64(publisher)).otherwise(F.col("document")).alias("document"))
        .groupBy("hash", "document")
        # Any one publisher of a copied document will do, but not the same one for every document.
        .agg(F.min(F.struct(F.xxhash64("document", "owner", "repository"), "owner", "repository")).alias("first"))
        .select("hash", "first.owner", "first.repository")
        .distinct()
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("hash")
        .agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    )
    judged = (
        found.select("row", "s.*")
        .join(spread, "hash")
        .withColumn("live", F.col("owners") <= few_owners)
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", "rank", "end", "kind", "live", "repositories", "owners"))
            ).alias("secrets")
        )
    )
    known = F.filter("secrets", lambda s: s["kind"] != "opaque")
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    kept = F.filter("secrets", lambda s: (s["kind"] != "opaque") | (s["live"] & apart(s)))
    bare = rows.filter(F.size("found") == 0).select("doc_id", F.array().cast(judged.schema["secrets"].dataType).alias("secrets"))
    return rows.select("row", "doc_id").join(judged, "row").select("doc_id", kept.alias("secrets")).unionByName(bare)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many credentials of each known format, how many look live, and all positions.

    base_sha256 is the hash of the known-format spans alone, so that two scans can be compared.
    """
    found = find_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    known = F.filter("secrets", lambda s: s["kind"] != "opaque")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )
