"""Secrets in texts: known credential shapes, and values that would be costly to guess.

Patterns find assignments to credential names, access keys and long hexadecimal runs.
Values that stand in a credential context are also rated by the number of guesses an
attacker needs: the cheapest way to cut the value into words, dates, repeats, keyboard
walks and brute-force stretches.  Costly values are reported as spans of their own.

Any word of the corpus can be a stretch, and costs the more guesses the fewer documents hold
it.  Only the counts of words that occur in a value are kept, so no vocabulary has to be held anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from math import log10

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from marketlab.llm.frames import add_columns, stored
from marketlab.tables import small, table

# Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", re.A)
# A drawn line, which hides nothing although it stands where a value would.
RULE = re.compile(r"([+/_.=-])\1*+")
# One word of running text: letters of one case, at most the first one a capital, never many consonants in a row.
WORD = re.compile(r"(?!.*[^aeiouyAEIOUY\W\d_]{6})(?:[^\W\d_A-Z]|(?<!\w)[A-Z])[^\W\d_A-Z]{0,23}|(?!.*[^AEIOUY]{6})[A-Z]{1,24}")
CHOSEN = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9]).{8,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}+")
HEX = re.compile(r"[0-9a-f]{24,}+")
# Names and phrases after which a credential follows, wider than those of ASSIGN.  Those that also end
# ordinary words (compass, pallbearer) must begin a word, or a part of a name like userPass.
CONTEXT = re.compile(
    r"""(?:(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:pass|bearer)"""
    r"""|(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?|(?:private|access|client|signing)[_-]?key))"""
    r"""["']?(?:\x20{0,8}[:=]\x20{0,8}|\x20is\x20)["']?([^\s"'<>,;]++)""",
    re.A,
)
# Guesses, as a power of ten, from which a value counts as a secret.
COSTLY = 10.0
# Longest word, date or walk looked for in a value; a repeat can have any length.
LONGEST = 24
# Letters, also joined by hyphens, in which words of a value are looked for.
LETTERS = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
# Words common in passwords, most frequent first, and those that mostly describe credentials.
COMMON_WORDS = (
    "password love admin welcome dragon monkey letmein master hello princess sunshine shadow football baseball "
    "iloveyou superman batman trustno login flower freedom whatever secret summer winter spring autumn charlie "
    "michael jordan jessica ashley michelle daniel thomas robert hunter killer soccer hockey ranger buster pepper "
    "ginger cookie computer internet qwerty test user guest root default changeme example token access system "
    "server oracle database private public company google apple samsung money angel baby lucky star happy "
    "required invalid valid expired missing incorrect correct wrong empty optional mandatory encrypted hashed stored "
    "generated rejected accepted revoked changed protected provided needed disabled enabled case-sensitive"
).split()
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "01234567890", "abcdefghijklmnopqrstuvwxyz")
WALKS += tuple(w[::-1] for w in WALKS)
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d")


def word_ranks(words=COMMON_WORDS) -> dict[str, int]:
    """Rank of each word of a list that starts with the most frequent."""
    return {w: r for r, w in reversed(list(enumerate((w.lower() for w in words), 1)))}


def words_within(value: str) -> Iterator[str]:
    """Every stretch of letters in a value that could be a word, in lower case."""
    for run in LETTERS.findall(value.lower()):
        for start in range(len(run) - 2):
            for end in range(start + 3, min(start + LONGEST, len(run)) + 1):
                if run[start] != "-" != run[end - 1]:
                    yield run[start:end]


def _piece_cost(piece: str, ranks: Mapping[str, int]) -> float | None:
    """Guesses (log10) for a stretch that is one word, date, repeat or walk; None if it is none of these."""
    low = piece.lower()
    if low in ranks:
        return log10(ranks[low] + 1) + (0 if piece == low else 0.3 if piece in (low.title(), low.upper()) else len(piece) * 0.3)
    if len(set(piece)) == 1:
        return log10(95 * len(piece))
    if any(low in w for w in WALKS):
        return log10(2 * 26 * len(piece))
    if piece[0].isdigit() and piece[-1].isdigit() and DATE.fullmatch(piece):
        return log10(365 * 120) if len(piece) > 4 else log10(200)
    return None


def guess_cost(value: str, ranks: Mapping[str, int], enough: float = 40.0) -> float:
    """Guesses (log10) that the cheapest segmentation of ``value`` needs, at most ``enough``.

    ``best[i]`` is the cheapest cost of the first ``i`` characters.  A further stretch
    multiplies the guesses by its own and by two for the choice of its kind.
    """
    per_letter = log10(max(2, 10 * any(c.isdigit() for c in value) + 26 * any(c.islower() for c in value) + 26 * any(c.isupper() for c in value) + 33 * any(not c.isalnum() for c in value)))
    best, same = [0.0], 0  # ``same`` is where the run of one character up to ``end`` begins
    for end in range(1, len(value) + 1):
        cost = best[-1] + per_letter
        if value[end - 1] != value[same]:
            same = end - 1
        if end - same > LONGEST:
            cost = min(cost, best[same] + log10(95 * (end - same)) + 0.3)
        for start in range(max(0, end - LONGEST), end - 2):
            if best[start] < cost and (piece := _piece_cost(value[start:end], ranks)) is not None:
                cost = min(cost, best[start] + piece + 0.3)
        best.append(cost)
        if end >= LONGEST and min(best[-LONGEST:]) >= enough:
            return enough  # every continuation costs at least as much
    return min(best[-1], enough)


def candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """Known shapes and values in a credential context as (kind, start, end, value) by start, then kind; none for null.

    Within a kind spans don't overlap.  Spans of kind ``guess`` cover only the value.
    """
    if not text:
        return []
    found = [("assign", m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    found += [("guess", m.start(1), m.end(1), m[1]) for m in CONTEXT.finditer(text) if len(m[1]) >= 6]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _span_type(*last: StructField) -> ArrayType:
    return ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), *last]))


CANDIDATES, SPANS = _span_type(StructField("value", StringType())), _span_type(StructField("guesses", DoubleType()))


def word_counts(found: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """(word, n) for those of the distinct ``words`` that several documents hold.

    Values that follow the name of a credential don't count, so a leaked password doesn't
    become a word.
    """
    prose = F.when(F.size("__found") > 0, F.regexp_replace(text, CONTEXT.pattern, " ")).otherwise(F.col(text))
    held = found.select(F.explode(F.array_distinct(F.split(F.lower(prose), r"[^\p{L}\p{N}_-]+"))).alias("word"))
    # Counted first, so that each word is looked up once and not in every document.  This is no semi-join,
    # because Spark would move one below the count.
    return held.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1").join(small(words), "word")


def value_costs(found: DataFrame, text: str) -> DataFrame:
    """(value, guesses) for each distinct value among the candidates ``__found`` of documents.

    An attacker tries common passwords first.  Any other word takes as many guesses as there
    are documents for each one that holds it.
    """
    values = stored(found.select(F.explode(F.transform("__found", lambda s: s["value"])).alias("value")).distinct())

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[str, str]] = []
        for batch in batches:
            for value in batch["value"]:
                rows += ((value, word) for word in set(words_within(value)))
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=["value", "word"])
                    rows = []
        yield pd.DataFrame(rows, columns=["value", "word"], dtype=object)

    within = stored(values.mapInPandas(parts, "value string, word string"))
    counts = stored(word_counts(found, text, stored(within.select("word").distinct())))
    guesses = F.lit(float(found.count())) / F.col("n")
    known = within.join(small(counts), "word").groupBy("value").agg(F.collect_list(F.struct("word", guesses.alias("rank"))).alias("words"))
    common = word_ranks()

    def price(value: str, words: list[dict] | None) -> tuple[float]:
        return (guess_cost(value, {w["word"]: w["rank"] for w in words or ()} | common),)

    return stored(add_columns(values.join(known, "value", "left"), ["value", "words"], [StructField("guesses", DoubleType())], lambda: price, drop=("words",)))


def scan_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets", costly: float = COSTLY) -> DataFrame:
    """``docs`` with the secrets of each whole text as an array of (kind, start, end, guesses).

    Positions count characters, the end exclusive; guesses are powers of ten.  Values that
    only their context makes suspicious are left out if they take less than ``costly``.
    Null and empty texts have no secrets; a column named ``spans`` is replaced.
    """
    found = add_columns(docs.drop(spans), [text], [StructField("__found", CANDIDATES)], lambda: lambda t: (candidates(t),))
    found = stored(found.withColumn("__row", F.monotonically_increasing_id()))
    each = found.select("__row", F.posexplode("__found").alias("at", "s")).select("__row", "at", "s.*")
    priced = each.join(small(value_costs(found, text)), "value").filter((F.col("kind") != "guess") | (F.col("guesses") >= costly))
    lists = priced.groupBy("__row").agg(F.sort_array(F.collect_list(F.struct("at", "kind", "start", "end", "guesses"))).alias("__spans"))
    # Only texts with candidates are joined; all others stay where they are.
    none = F.array().cast(SPANS)
    kept = F.transform("__spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["guesses"].alias("guesses")))
    with_spans = found.filter(F.size("__found") > 0).join(lists, "__row", "left").withColumn(spans, F.coalesce(kept, none))
    without = found.filter(F.size("__found") == 0).withColumn(spans, none)
    return with_spans.drop("__row", "__found", "__spans").unionByName(without.drop("__row", "__found"))


def hidden_parts(text: str, spans: list[tuple[str, int, int, float]], costly: float = COSTLY) -> list[tuple[int, int]]:
    """Which parts of a text to mask for its secrets, in order and without overlap; of an assignment, only the value.

    A value that is cheap to guess, a single word, a drawn line or a call in program code
    (``token = tokenizer.decode(ids)``) is no secret, although it stands where one would.  An assigned
    value that mixes letters and digits like a chosen password is one, however cheap.
    """
    parts: list[tuple[int, int]] = []
    for kind, start, end, guesses in spans:
        if kind in ("assign", "guess"):
            start = ASSIGN.match(text, start).start(1) if kind == "assign" else start
            value = text[start:end].rstrip(".")
            chosen = kind == "assign" and CHOSEN.fullmatch(value)
            if guesses < costly and not chosen or WORD.fullmatch(value) or RULE.fullmatch(value) or text[end : end + 1] == "(" or "(" in value:
                continue
        if parts and start < parts[-1][1]:
            parts[-1] = parts[-1][0], max(end, parts[-1][1])
        else:
            parts.append((start, end))
    return parts


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced by ``mask``; all else stays as it is.

    Null and empty texts stay, and repeated rows are masked alike.
    """

    def masked(value: str, spans: list[dict]) -> tuple[str]:
        parts, done = [], 0
        for start, end in hidden_parts(value, [(s["kind"], s["start"], s["end"], s["guesses"]) for s in spans]):
            parts += [value[done:start], mask]
            done = end
        return ("".join([*parts, value[done:]]),)

    scanned = scan_secrets(docs, text, "__secrets")
    hit = add_columns(scanned.filter(F.size("__secrets") > 0), [text, "__secrets"], [StructField(text, StringType())], lambda: masked, drop=("__secrets",))
    clean = scanned.filter(F.size("__secrets") == 0)
    order = [F.col(f"`{c}`") for c in docs.columns]
    return clean.select(*order).unionByName(hit.select(*order))


def span_list(spans, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of an array of spans, joined by commas; only ``kinds`` if given."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed shapes, a digest of their spans, and all spans."""
    done = scan_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return done.select(
        "doc_id",
        *(count(k) for k in KINDS[:3]),
        F.sha2(span_list("secrets", KINDS[:3]).cast("binary"), 256).alias("base_sha256"),
        span_list("secrets").alias("spans"),
    )
