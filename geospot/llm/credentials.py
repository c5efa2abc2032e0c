"""Secrets in texts, with weak candidates judged by what stands near them.

Three patterns are reported wherever they match: values assigned to words such as
``password``, cloud access keys and long hexadecimal runs.  Other parts of a credential
mean little alone: a login name, a short password, a long random string, an address.
These are reported only when the parts that complete them lie within the same scope of
text, found by an interval join.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geospot.llm.store import stored

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
SCOPE = 300


@dataclass(frozen=True)
class Part:
    """One kind of span; ``needs`` names the roles that must be near a weak one.

    ``group`` and ``lengths`` say which part of a match must have how many characters.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    lengths: tuple[int, int] = (1, 1 << 30)
    needs: tuple[str, ...] = ()


#: Strong kinds come first; spans that start together are listed in this order.
PARTS = (
    Part("assign", "secret", ASSIGNED, 2, (12, 1 << 30)),
    # 18 characters or more; a run of them that is too short holds no longer one.
    Part("access", "identifier", r"AKIA[A-Z0-9]{14,}"),
    Part("hex", "secret", r"[0-9a-f]{16,}"),
    Part("short_secret", "secret", ASSIGNED, 2, (6, 11), ("identifier",)),
    Part("random_string", "secret", r"\b(?=[A-Za-z]{0,39}[0-9+/])[A-Za-z0-9+/]{40}\b", needs=("identifier",)),
    Part("login", "identifier", r"""(?i)\b(?:user|username|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
         needs=("secret",)),
    Part("endpoint", "endpoint", r"""\b[a-z]{2,12}://[^\x00-\x20"'<>]{4,}""", needs=("identifier", "secret")),
)
STRONG = [part.kind for part in PARTS if not part.needs]
ROW = ["doc_id", "text_hash"]


def _found(text: Column, part: Part) -> Column:
    """The lengths of the matches and of the gaps before them, null without a match."""
    pattern = F.lit(part.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, part.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), F.length).alias("value"),
    )
    return F.when(text.rlike(part.pattern), lengths)


def spans(documents: DataFrame) -> DataFrame:
    """Every part in every text: ``doc_id, text_hash, kind, start, end`` in characters.

    Matches of one kind are the leftmost that do not overlap; those whose value has the
    wrong length are then dropped.
    """
    each = F.array(*(F.struct(F.lit(k).alias("part"), _found(F.col("text"), part).alias("found"))
                     for k, part in enumerate(PARTS)))
    rows = documents.where("text <> ''").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = rows.select(*ROW, F.explode(F.filter(each, lambda x: x["found"].isNotNull())).alias("x"))
    rows = rows.select(*ROW, "x.part", F.posexplode("x.found").alias("at", "m")).distinct()
    before = Window.partitionBy(*ROW, "part").orderBy("at")
    end = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(before)
    fits = F.lit(False)
    for k, part in enumerate(PARTS):
        fits = fits | ((F.col("part") == k) & F.col("m.value").between(*part.lengths))
    return rows.select(*ROW, "part", (end - F.col("m.size")).alias("start"), end.alias("end"),
                       fits.alias("fits")).where("fits").drop("fits")


def _named(k: Column, field: str) -> Column:
    return F.element_at(F.array(*(F.lit(getattr(part, field)) for part in PARTS)), k + 1)


def linked(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The strong spans, and the weak ones with all complementary parts within ``scope``.

    A weak span that overlaps a strong one says nothing new and is dropped.
    """
    strong = F.col("part") < len(STRONG)
    by_start = Window.partitionBy(*ROW).orderBy("start", "part")
    covered = F.coalesce(F.max(F.when(strong, F.col("end"))).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"), F.lit(False))
    # The spans that follow, seen from the end: a running minimum takes linear time.
    from_end = Window.partitionBy(*ROW).orderBy(F.desc("start"), F.desc("part"))
    covering = F.coalesce(F.min(F.when(strong, F.col("start"))).over(
        from_end.rowsBetween(Window.unboundedPreceding, -1)) < F.col("end"), F.lit(False))
    parts = found.withColumn("hidden", ~strong & (covered | covering)).where("NOT hidden").drop("hidden")
    near = parts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), _named(F.col("part"), "role").alias("role"), F.col("start").alias("s"),
                        F.col("end").alias("e"),
                        F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))).alias("block"))
    weak = parts.where(~strong).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)))
    needs = F.lit(False)
    for k, part in enumerate(PARTS):
        if part.needs:
            needs = needs | ((F.col("part") == k) & F.col("role").isin(*part.needs))
    complete = F.lit(False)
    for k, part in enumerate(PARTS):
        complete = complete | ((F.col("part") == k) & (F.col("roles") == len(part.needs)))
    # A row without an id has parts, too.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    completed = (
        weak.join(near.withColumnRenamed("block", "_block"), same & (F.col("block") == F.col("_block")))
        .where(needs & (F.col("s") < F.col("end") + scope) & (F.col("e") > F.col("start") - scope))
        .groupBy(*ROW, "part", "start", "end").agg(F.count_distinct("role").alias("roles"))
        .where(complete).drop("roles")
    )
    return found.where(strong).unionByName(completed)


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Every document with the secrets in its text.

    Returns ``doc_id`` and ``secrets``, an array of ``start, part, kind, end, strong`` in
    the order of the text (characters, end exclusive; empty for null and empty texts),
    one row for each input row.
    """
    # Stored, as linking reads the spans several times and the patterns are slow.
    found = linked(stored(spans(documents), "secret-spans"), scope).groupBy(*ROW).agg(F.array_sort(F.collect_list(F.struct(
        "start", "part", _named(F.col("part"), "kind").alias("kind"), "end",
        (F.col("part") < len(STRONG)).alias("strong")))).alias("secrets"))
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_hash"] == found["text_hash"])
    return rows.join(found, same, "left").select(
        rows["doc_id"], F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets"))
