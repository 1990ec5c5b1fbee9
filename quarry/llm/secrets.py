"""Credentials in texts: a trigram index narrows down which patterns to try where.

Every rule is a regular expression.  From its parse tree follow the trigrams
that a match must hold: alternatives of sets, one of which has to be complete.
An inverted index lists, for each of these trigrams, the documents that contain
it; intersecting its postings leaves the rule's candidates, and only there does
the expression run.  A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import let, running, staged
from quarry.sources.files import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The first three are the base rules; the others add well-known key formats.
BASE_RULES = (
    Rule(
        "assign",
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: What stands between the lines of a key: white space, or marks of quoted and escaped text.
_GAP = r"""[\x20\t\r\n\\>"']*+"""
#: From the BEGIN line to the END line.  Without an END line before the next dashed one, to the end of the base64
#: text: long runs, then a shorter one if it ends its line or doesn't look like a word.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]++)*+"
    rf"(?:{_GAP}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)*+"
    rf"(?:{_GAP}(?=[A-Za-z]*+(?:[0-9+/=]|(?![^\r\n]))|[A-Z]*+[a-z]++[A-Z])[A-Za-z0-9+/]++={{0,2}}+)?+)"
)
KEY_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"(ghp_|gho_|ghu_|ghs_|ghr_|github_pat_)[A-Za-z0-9_]{30,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"(sk_live_|rk_live_)[A-Za-z0-9]{20,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + KEY_RULES

#: Ways to spell a pattern that are followed up; a part that would make more is left open.
MAX_SPELLINGS = 64
_OPEN = "\n"  # stands for text that the pattern leaves open; joins no trigram


def _spellings(node) -> set[str]:
    """All ways to spell a parsed pattern in lower case, with ``_OPEN`` for what isn't fixed."""
    found = {""}
    for kind, value in node:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is op.BRANCH:
            part = set().union(*map(_spellings, value[1]))
        elif kind is op.SUBPATTERN:
            part = _spellings(value[3])
        elif kind is op.MAX_REPEAT and value[1] == 1:
            part = _spellings(value[2]) | {""}
        elif kind is op.MAX_REPEAT and value[0] > 0:
            part = {s + _OPEN for s in _spellings(value[2])}
        else:
            part = {_OPEN}
        found = {a + b for a, b in product(found, part if len(found) * len(part) <= MAX_SPELLINGS else {_OPEN})}
    return found


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Sets of lower-case trigrams; a match of the pattern holds all of at least one set.  Empty: nothing is mandatory."""
    ways = set()
    for spelling in _spellings(parser.parse(pattern)):
        ways.add(frozenset(s[i : i + 3] for s in spelling.split(_OPEN) for i in range(len(s) - 2)))
    if frozenset() in ways:
        return frozenset()
    return frozenset(w for w in ways if not any(other < w for other in ways))


def trigram_index(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings ``trigram``, ``doc_id``, ``text_hash`` for every trigram that a rule may ask for."""
    wanted = sorted({t for r in rules for way in trigram_query(r.pattern) for t in way})
    held = let(F.lower("text"), lambda t: F.filter(F.lit(wanted), lambda g: F.contains(t, g)))
    return texts.select("doc_id", "text_hash", F.explode(held).alias("trigram")).select("trigram", "doc_id", "text_hash")


def rule_candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``kinds`` of rules whose trigrams the text holds."""
    held = index.groupBy("doc_id", "text_hash").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        ways = trigram_query(rule.pattern)
        if ways:
            complete = [F.size(F.array_intersect("held", F.lit(sorted(way)))) == len(way) for way in sorted(ways, key=sorted)]
            kinds.append(F.when(F.greatest(*complete, F.lit(False)), F.lit(rule.kind)))
    found = held.select("doc_id", "text_hash", F.array_compact(F.array(*kinds)).alias("kinds"))
    return found.where(F.size("kinds") > 0)


#: Positions in characters and in bytes of UTF-8, ends exclusive.
_SPANS = "array<struct<start:int,order:int,kind:string,end:int,start_byte:int,end_byte:int>>"


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches from left to right."""
    pattern, none = F.lit(rule.pattern), F.array().cast(_SPANS)

    def spans(whole: Column) -> Column:
        def ends(size: Callable[[Column], Column]) -> Column:
            return running(F.zip_with(between, whole, lambda a, b: size(a) + size(b)), lambda a, b: a + b)

        between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole))
        judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
        found = F.arrays_zip(whole.alias("whole"), judged.alias("judged"), ends(F.length).alias("end"), ends(F.octet_length).alias("end_byte"))
        span = lambda m: F.struct(
            (m["end"] - F.length(m["whole"])).alias("start"),
            F.lit(order).alias("order"),
            F.lit(rule.kind).alias("kind"),
            m["end"],
            (m["end_byte"] - F.octet_length(m["whole"])).alias("start_byte"),
            m["end_byte"],
        )
        return F.transform(F.filter(found, lambda m: m["judged"] >= rule.least), span).cast(_SPANS)

    return F.when(F.rlike(text, pattern), let(F.regexp_extract_all(text, pattern, F.lit(0)), spans)).otherwise(none)


def _locate(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``docs`` with ``secrets``, by start and then rule order, positions in bytes included."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    index = staged(trigram_index(texts, rules), "trigram-index")
    candidates = staged(rule_candidates(index, rules), "secret-candidates")
    candidates = candidates.select(F.struct("doc_id", "text_hash", "kinds").alias("__candidate"))

    same = F.col("__candidate.text_hash").eqNullSafe(F.xxhash64(docs["text"])) & F.col("__candidate.doc_id").eqNullSafe(docs["doc_id"])
    joined = docs.join(candidates, same, "left")
    found = []
    for order, rule in enumerate(rules):
        spans = _matches(text, rule, order)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("__candidate.kinds", rule.kind), spans).otherwise(F.array().cast(_SPANS))
        found.append(spans)
    return joined.withColumn("secrets", F.array_sort(F.concat(*found))).drop("__candidate")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: spans ``start``, ``order``, ``kind``, ``end`` by start, then rule order.

    Needs ``doc_id`` and ``text``; whole texts are searched and a NULL text is
    empty.  Matches of one rule never overlap; those of different rules may.
    Repeated rows get equal results.  A column named ``secrets`` is replaced.
    """
    span = lambda s: F.struct(s["start"], s["order"], s["kind"], s["end"])
    return _locate(docs, rules).withColumn("secrets", F.transform("secrets", span))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the base kinds, a checksum of their spans, and all spans, for every row of ``documents``."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``, and ``n_chars`` (if there) brought up to date.

    Overlapping spans are replaced together.  Other texts stay as they are.
    """
    def blank(raw: Column, reach: Column) -> Column:
        """The text before each secret that no earlier one reaches into, a mark for it, and what follows the last."""

        def piece(span: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
            kept = F.substr(raw, before + 1, span["start_byte"] - before).cast("string")
            return F.when((i == 0) | (span["start_byte"] >= before), F.concat(kept, F.lit("[secret]"))).otherwise("")

        rest = F.substr(raw, F.element_at(reach, -1) + 1, F.octet_length(raw)).cast("string")
        return F.concat(F.array_join(F.transform("secrets", piece), ""), rest)

    found = _locate(docs.withColumn("__row", F.struct(*docs.columns)).select("doc_id", "text", "__row"), RULES)
    reach = running(F.transform("secrets", lambda s: s["end_byte"]), F.greatest)
    clean = F.when(F.size("secrets") > 0, let(F.encode("text", "utf-8"), lambda raw: let(reach, lambda r: blank(raw, r)))).otherwise(F.col("text"))
    out = found.select("__row", clean.alias("__text"), (F.size("secrets") > 0).alias("__changed"))
    columns = {c: F.col(f"__row.{c}") for c in docs.columns}
    columns["text"] = F.col("__text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("__changed"), F.length("__text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return out.select(*[c.alias(name) for name, c in columns.items()])
