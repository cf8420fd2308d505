"""Personal data in texts: patterns propose, checksums confirm, nearby words rate.

Mail and network addresses, payment cards, phone numbers and bank accounts are found by
pattern.  Cards must pass the Luhn check and accounts the mod-97 check.  Each span gets a
score that rises when words near it speak of its kind and falls when they speak of
order or part numbers.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from marketlab.llm.credentials import span_list
from marketlab.llm.frames import add_columns
from marketlab.tables import table

# Kinds of spans in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits begins.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _account_pattern() -> re.Pattern:
    """Accounts in group 1, each as long as its country has them; of other countries as long as the text goes on."""
    known = "|".join(IBAN_LENGTHS)
    shapes = [rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"]
    for length in sorted(set(IBAN_LENGTHS.values())):
        countries = "|".join(c for c, n in IBAN_LENGTHS.items() if n == length)
        groups, rest = divmod(length - 4, 4)
        shapes.append(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    return re.compile(rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join(shapes)})\b))", re.A)


IBAN = _account_pattern()


def _begins_with(words: str) -> re.Pattern:
    return re.compile(rf"(?i)\b(?:{'|'.join(words.split())})")


# How sure each kind is by itself, and beginnings of English, German, French, Spanish and Italian words that speak for it.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.9}
SPEAKS_FOR = {
    "email": _begins_with("mail e-mail email contact kontakt contacto contatt courriel correo write schreib écri escrib scriv reply answer"),
    "ip": _begins_with(r"ip\b address adress adresse dirección indirizzo host server serv client gateway router login ping"),
    "card": _begins_with("card karte carte tarjeta carta visa master amex credit kredit crédit crédito credito debit pay zahl paiement pago expir cvv cvc"),
    "phone": _begins_with(r"phone tel\b telef téléph mobil cell call anruf ruf appel llam chiam fax handy portable móvil whatsapp sms"),
    "iban": _begins_with("iban account konto compte cuenta conto bank banque banco banca bic swift transfer überweis virement bonific"),
}
# Such beginnings that speak of order, part or document numbers instead.
SPEAKS_AGAINST = _begins_with(
    r"order bestell command pedido ordin part\x20no artikel article artículo serial serien série serie version isbn issn invoice rechnung facture factura fattura example beispiel exemple ejemplo esempio test"
)
# Characters on either side in which such words count.
NEARBY = 40


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn check of payment cards."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes its mod-97 check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    """Mail addresses, found from each ``@`` outwards, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        free = at + 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        at = text.find("@", free)


def _accounts(text: str):
    """Account numbers that pass their check; one that fails hides none that begins inside it."""
    free = 0
    for m in IBAN.finditer(text):
        if m.start(1) >= free and mod97(m[1].replace(" ", "")):
            yield m.span(1)
            free = m.end(1)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_personal(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score from 0 to 1) of one text by kind, then start; none for null.

    Within a kind spans don't overlap.  A match that fails its check is dropped, and the
    search goes on behind it.
    """
    if not text:
        return []
    found = [("email", *s) for s in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    found += [("iban", *s) for s in _accounts(text)]
    spans = []
    for kind, start, end in found:
        near = text[max(0, start - NEARBY) : start] + " " + text[end : end + NEARBY]
        score = BASE_SCORE[kind] + 0.3 * bool(SPEAKS_FOR[kind].search(near)) - 0.3 * bool(SPEAKS_AGAINST.search(near))
        spans.append((kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return spans


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())]))


def scan_personal(docs: DataFrame, text: str = "text", spans: str = "personal") -> DataFrame:
    """``docs`` with the personal data of each whole text as an array of (kind, start, end, score).

    Positions count characters, the end exclusive.  Null and empty texts have none; a
    column named ``spans`` is replaced.
    """
    return add_columns(docs, [text], [StructField(spans, SPANS)], lambda: lambda t: (find_personal(t),))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans of these kinds, all spans, and the score of each."""
    done = scan_personal(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return done.select(
        "doc_id",
        *(count(k) for k in KINDS[:4]),
        F.sha2(span_list("personal", KINDS[:4]).cast("binary"), 256).alias("base_sha256"),
        span_list("personal").alias("spans"),
        F.array_join("personal.score", ",").alias("scores"),
    )
