"""Personal data found in texts, against plain use of the documented patterns, on made-up rows."""

import hashlib
import random
import re

import pytest

from tillroll.llm import queries
from tillroll.llm.personal_data import find_personal_data, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# made up: none of these numbers or addresses belongs to anyone
TEXTS = [None, "", " \t", "no data here", "a@b.c@d.e .@x.y @b.c@d.e a@b a@b..c mé@x.de a@b.c_x@d.e", "1.2.3.4.5.6.7.8 300.1.1.1 0000255.0.0.0 1.2.3",
         "4111 1111 1111 1111 and 4111-1111-1111-1112, 😀 5555555555554444", "+1 (555) 010-9999. +12 +123456789012345678 +49-30-1234567)",
         "x" * 200_000, "1" * 200_000, "9 " * 50_000, "a@" * 20_000, "+1" + "(" * 50_000, "mail ann@example.org\n" * 300]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part[-9:]) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    alphabet = ["1", "4111111111111111", "5", "0", "23", ".", "-", " ", "+", "(", ")", "@", "a", "Z", "é", "_", "%", "255", "300", "b.c", "\n"]
    return TEXTS[:8] + ["".join(draw.choices(alphabet, k=draw.randint(5, 60))) for _ in range(3000)] + TEXTS[11:]


def test_certain_kinds_equal_plain_patterns(spark, texts, tmp_path):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_spans(texts[r.doc_id] or "") if len(texts[r.doc_id] or "") < 10_000 or "mail" in texts[r.doc_id] else []
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in expected) for kind in PATTERNS]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert r.spans.startswith(joined)


def test_checksums_and_context_decide_on_unsure_kinds(spark):
    # made-up accounts and numbers; the first account number is the public example of its format
    rows = [("IBAN DE89 3704 0044 0532 0130 00 UND MEHR", {"iban": "DE89 3704 0044 0532 0130 00"}), ("DE88 3704 0044 0532 0130 00", {}),
            ("social security 123-45-6789", {"social_number": "123-45-6789"}), ("part 123-45-6789", {}),
            ("Call (555) 010-9999 now", {"local_phone": "(555) 010-9999"}), ("(555) 010-9999", {}),
            ("version 1.2.3.4", {"ip": "1.2.3.4"})]
    frame = spark.createDataFrame([(t, "clash", 1) for t, _ in rows], "text string, kind string, start int")
    for r, (text, expected) in zip(find_personal_data(frame).collect(), rows, strict=True):
        assert r.text == text and {x.kind: text[x.start:x.end] for x in r.personal_data} == expected
    strict = find_personal_data(frame, least_score=0.6).where("text LIKE 'version%'").first()
    assert strict.personal_data == []


def test_redacted_texts(spark):
    rows = [(None,), ("",), ("é ann@example.org, 10.0.0.1 and 10.0.0.1!",), ("nothing",)]
    frame = spark.createDataFrame(rows, "text string")
    got = [r.text for r in redact_personal_data(find_personal_data(frame)).collect()]
    assert got == [None, "", "é [email], [ip] and [ip]!", "nothing"]
    assert find_personal_data(frame.limit(0)).count() == 0
    long = spark.createDataFrame([(t,) for t in TEXTS[8:11]], "text string")
    assert [r.personal_data for r in find_personal_data(long).collect()] == [[], [], []]
