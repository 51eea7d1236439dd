"""Secret scanning with a trigram index.

Most rules can only match a text that holds certain letter triples. Each rule's regular expression is
turned into a Boolean query over trigrams, an index from trigram to documents answers it, and only the
documents it returns are searched with the expression. A rule whose expression guarantees no trigram
searches every text.

The index is split into segments of documents, so the postings of a trigram that a third of all
documents hold are spread over many rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as syntax

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import text_of



@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Credentials assigned to a name, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that services publish for their own tokens.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Most strings a part of an expression is spelled out into.
_SPELLED = 64
#: Documents per index segment, on average.
SEGMENT_DOCS = 4096


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> list[frozenset[frozenset[str]]]:
    """Clauses that every text matching ``pattern`` fulfils, over trigrams in lower case.

    Each clause is a set of alternatives; one alternative's trigrams are all present. No clause means
    that the expression guarantees no trigram.
    """
    clauses: list[frozenset[frozenset[str]]] = []

    def close(spelled: set[str]) -> None:
        """Ends a run of spelled-out text, keeping what it guarantees."""
        options = {_trigrams(s) for s in spelled}
        if all(options):
            clauses.append(frozenset(o for o in options if not any(p < o for p in options)))

    def spell(nodes) -> set[str] | None:
        """All strings a sequence can match, or None if they are too many."""
        runs = {""}
        for op, value in nodes:
            if op is ops.LITERAL:
                options = {chr(value).lower()}
            elif op is ops.SUBPATTERN:
                options = spell(value[-1])
            elif op is ops.BRANCH:
                parts = [spell(branch) for branch in value[1]]
                options = None if None in parts else set().union(*parts)
            elif op is ops.MAX_REPEAT and value[1] <= 1:
                inner = spell(value[2])
                options = None if inner is None else inner | ({""} if value[0] == 0 else set())
            elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
                options = {chr(v).lower() for _, v in value}
            else:
                options = None
            if options is None or len(runs) * len(options) > _SPELLED:
                return None
            runs = {a + b for a in runs for b in options}
        return runs

    def walk(nodes) -> None:
        run = {""}
        for node in nodes:
            options = spell([node])
            if options is not None and len(run) * len(options) <= _SPELLED:
                run = {a + b for a in run for b in options}
                continue
            close(run)
            run = options or {""}
            if options is None and node[0] is ops.SUBPATTERN:
                walk(node[1][-1])
        close(run)

    walk(syntax.parse(pattern))
    return clauses


def trigram_postings(texts: DataFrame, trigrams: list[str], segments: int) -> DataFrame:
    """The index of ``texts`` (``key``, ``text``): ``segment``, ``trigram`` and the ``keys`` that hold it.

    Letters count in either case. Only the given trigrams are indexed.
    """
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("folded", t))
    return (texts.select("key", F.lower("text").alias("folded"))
            .select("key", F.pmod("key", F.lit(segments)).alias("segment"),
                    F.explode(held).alias("trigram"))
            .groupBy("segment", "trigram").agg(F.collect_set("key").alias("keys")))


def candidates(postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``key`` and the ``kinds`` of the rules whose trigram query a text fulfils."""
    by_segment = postings.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("keys_of"))

    def in_all(lists: Column) -> Column:
        return F.aggregate(lists, F.get(lists, 0), F.array_intersect)

    def holding(option: frozenset[str]) -> Column:
        return in_all(F.transform(F.array(*map(F.lit, sorted(option))), lambda t: F.coalesce(
            F.col("keys_of")[t], F.array().cast("array<long>"))))

    def answer(clauses) -> Column:
        return in_all(F.array(*[F.array_distinct(F.flatten(F.array(*map(holding, sorted(c, key=sorted)))))
                                for c in clauses]))

    found = F.array(*[F.struct(F.lit(kind).alias("kind"), answer(clauses).alias("keys"))
                      for kind, clauses in queries.items()])
    return (by_segment.select(F.explode(found).alias("found"))
            .select("found.kind", F.explode("found.keys").alias("key"))
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Every secret in every text: ``doc_id`` and ``spans``, an array of (``start``, ``kind``, ``end``).

    Positions count code points and ``end`` is exclusive. Per kind, matches are the leftmost ones that do
    not overlap; spans come in order of start, then of the rules. A text without secrets, an empty and a
    NULL text have an empty array. Each row has a result of its own, repeated rows and rows with a NULL
    ``doc_id`` included; other columns are ignored.
    """
    text = text_of()
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    if queries:
        wanted = sorted({t for clauses in queries.values() for c in clauses for o in c for t in o})
        segments = docs.select("doc_id").count() // SEGMENT_DOCS + 1
        searched = rows.join(candidates(trigram_postings(rows, wanted, segments), queries), "key", "left")
    else:
        searched = rows.withColumn("kinds", F.lit(None).cast("array<string>"))

    found = [F.when(F.array_contains("kinds", r.kind) if r.kind in queries else F.rlike("text", F.lit(r.pattern)),
                    _matches(r, i)) for i, r in enumerate(rules)]
    matches = (searched.select("key", F.explode(F.array(*found)).alias("of_rule"))
               .select("key", F.posexplode("of_rule").alias("nth", "match"))
               .select("key", "nth", "match.*").distinct())
    so_far = Window.partitionBy("key", "rule").orderBy("nth")
    spans = (matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
             .filter("holds").groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"),
                                                       "rule", "end"))).alias("spans")))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"),
                                                    F.get(kinds, s["rule"]).alias("kind"),
                                                    s["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    return (rows.select("doc_id", "key").join(spans, "key", "left")
            .select("doc_id", F.coalesce(named, none).alias("spans")))


def _matches(rule: Rule, number: int) -> Column:
    """Each match's rule, characters since the match before it, length, and whether it is long enough."""
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
    between = F.split("text", rule.pattern, -1)
    return F.transform(
        F.arrays_zip(whole.alias("whole"), counted.alias("counted"),
                     F.slice(between, F.lit(1), F.size(whole)).alias("between")),
        lambda m: F.struct(F.lit(number).alias("rule"), F.length(m["between"]).alias("gap"),
                           F.length(m["whole"]).alias("size"),
                           (F.length(m["counted"]) >= rule.least).alias("holds")))
