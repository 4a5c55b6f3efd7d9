"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Mail addresses, network addresses, payment cards and international phone
numbers are certain enough on their own.  Bank accounts need a valid
checksum; social security numbers and local phone numbers count only beside a
word that speaks for them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]

# Each pattern starts at a literal or behind a lookbehind and gives nothing back,
# so that a long run of digits or letters is read once.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SOCIAL_NUMBER = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")

WORD = re.compile(r"[^\W\d_]+")
BEFORE, AFTER = 40, 20  # characters around a span whose words count
NEARBY = 0.2  # what such words add or take


def digits_of(text: str) -> str:
    return text.translate({ord(c): None for c in " ().+-"})


def passes_luhn(digits: str) -> bool:
    ones, doubled = digits[::-2], digits[-2::-2]
    return (sum(map(int, ones)) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international account number leaves a remainder of 1, its first four characters read last."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= len(digits_of(text)) <= 15


def is_network_address(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def mail_spans(text: str) -> Iterator[Span]:
    """Mail addresses: from each @ and its host back over the mailbox, at most to the end of the last address."""
    floor = 0
    for host in AT_HOST.finditer(text):
        before = text[floor:host.start()]
        mailbox = len(before) - len(before.rstrip(MAILBOX))
        if mailbox:
            yield host.start() - mailbox, host.end()
        floor = host.end() if mailbox else host.start() + 1


def account_spans(text: str) -> Iterator[Span]:
    """Bank accounts with a valid checksum, without words in capitals that may follow them."""
    for found in ACCOUNT.finditer(text):
        end = found.end()
        while end - found.start() >= 15:
            if passes_mod_97(text[found.start():end]):
                yield found.start(), end
                break
            end = text.rfind(" ", found.start(), end)


def matching(pattern: re.Pattern[str], valid: Callable[[str], bool] = bool) -> Callable[[str], Iterator[Span]]:
    """A search for the matches of ``pattern`` that pass a check; one that fails is not tried again in part."""
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its search, its score without context, and words that speak for or against it."""

    name: str
    spans: Callable[[str], Iterator[Span]]
    score: float
    speaks_for: frozenset[str]
    speaks_against: frozenset[str] = frozenset()


def words(text: str) -> frozenset[str]:
    return frozenset(text.split())


PHONE_WORDS = words("phone telephone tel call mobile fax telefon anrufen mobil handy téléphone appeler portable teléfono llamar móvil")

# Words in English, German, French and Spanish, in lower case.
CERTAIN = (
    Kind("email", mail_spans, 0.8, words("mail email contact write kontakt courriel écrire correo contacto")),
    Kind("ip", matching(FOUR_NUMBERS, is_network_address), 0.7, words("ip address host server login adresse serveur dirección servidor"),
         words("version release section chapter fassung abschnitt chapitre versión capítulo")),
    Kind("card", matching(DIGIT_CHAIN, is_card), 0.7, words("card credit visa mastercard payment karte zahlung carte paiement tarjeta pago"),
         words("isbn order tracking bestellung commande pedido")),
    Kind("phone", matching(DIALLED, is_phone), 0.7, PHONE_WORDS),
)
UNSURE = (
    Kind("iban", account_spans, 0.7, words("iban account bank konto compte banque cuenta banco")),
    Kind("social_number", matching(SOCIAL_NUMBER), 0.4, words("ssn social security insurance versicherung sécurité seguridad")),
    Kind("local_phone", matching(LOCAL_PHONE), 0.4, PHONE_WORDS),
)


def score_in(text: str, span: Span, kind: Kind) -> float:
    start, end = span
    near = {w.lower() for w in WORD.findall(text[max(0, start - BEFORE):start] + " " + text[end:end + AFTER])}
    return round(kind.score + NEARBY * bool(near & kind.speaks_for) - NEARBY * bool(near & kind.speaks_against), 2)


def personal_spans(text: str, least_score: float) -> list[dict]:
    """All findings of a text by kind, then start; an unsure one never overlaps another."""
    found, taken = [], bytearray(len(text))
    for kind in CERTAIN + UNSURE:
        for start, end in kind.spans(text):
            score = score_in(text, (start, end), kind)
            if score >= least_score and not (kind in UNSURE and any(taken[start:end])):
                found.append({"kind": kind.name, "start": start, "end": end, "score": score})
                taken[start:end] = b"\1" * (end - start)
    return found


def find_personal_data(df: DataFrame, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """Add ``personal_data``: kind, start, end (in characters) and score of every finding, by kind, then start.

    Null and empty texts have none.  A column of that name is replaced; all
    other columns and repeated rows stay as they are.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    @F.arrow_udf("array<struct<kind string, start int, end int, score double>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((personal_spans(text.as_py() or "", least_score) for text in texts), pa.list_(span))

    return df.withColumn("personal_data", scan.asNondeterministic()(F.col(text_col)))


def redact_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every finding in the column ``personal_data`` by its kind in brackets and drop that column."""
    redacted = F.expr(f"""aggregate(
        array_sort(personal_data, (a, b) -> a.start - b.start), struct('' AS done, 0 AS at),
        (s, x) -> struct(
            if(x.start < s.at, s.done, concat(s.done, substring(`{text_col}`, s.at + 1, x.start - s.at), '[', x.kind, ']')) AS done,
            greatest(s.at, x.end) AS at),
        s -> concat(s.done, substring(`{text_col}`, s.at + 1)))""")
    return df.withColumn(text_col, F.when(F.size("personal_data") > 0, redacted).otherwise(F.col(text_col))).drop("personal_data")
