"""Secrets left in texts: candidates by pattern, false positives removed by a random forest."""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

# long unbroken runs, values assigned to a name, and private key blocks
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}={0,2}")
ASSIGNED = re.compile(r"""[:=][ \t]*(?:"([^"\s]{8,})"|'([^'\s]{8,})'|([^\s"'`,;<>]{8,}))""")
# values inside of URLs and forms: of a query or fragment, and the password before a host
QUERY_VALUE = re.compile(r"""[?&#][^\s=&?#"'<>]{1,100}=([^\s"'`<>&#;,]{8,})""")
LOGIN = re.compile(r"""://[^\s/?#@:"'<>]*:([^\s/?#"'<>]+)@""")
LOGIN_BEFORE = re.compile(r"://[^\s/?#@]*$")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?(?:-----END [A-Z ]*PRIVATE KEY-----|\Z)", re.S)

# formats that issuers of access keys document, and values that look alike but open nothing
KNOWN_SECRET = re.compile(
    r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_\-]{35}"
    r"|eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+|-----BEGIN .*", re.S)
HARMLESS = re.compile(
    r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}|[\d\-./:T+Z]+|(?:https?:)?//.*|.*@.*|.*(?:example|changeme|placeholder|dummy).*"
    r"|(.)\1+|[A-Za-z\-_/]+", re.I | re.S)
SECRET_NAMES = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key", "auth",
                "credential", "private", "bearer")
FEATURES = ("length", "transitions", "digits", "distinct", "dictionary", "path", "named", "assigned", "quoted")


@dataclass(frozen=True)
class SecretModel:
    """A forest as flat arrays (a leaf has no feature and votes ``secret``), and the dictionary of ordinary words."""

    words: frozenset[str]
    roots: list[int]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret: np.ndarray


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of everything that may be a secret, in order; they may overlap.

    A URL is none itself, but the values inside of it are.
    """
    found = [m.span() for m in KEY_BLOCK.finditer(text)] if "-----BEGIN" in text else []
    for m in ASSIGNED.finditer(text):
        start, end = next(m.span(i) for i in (1, 2, 3) if m[i])
        if not text.startswith("//", start) and "://" not in text[start:end]:
            found.append((start, end))
    found += [m.span(1) for m in QUERY_VALUE.finditer(text)]
    found += [m.span(1) for m in LOGIN.finditer(text)] if "://" in text else []
    found += [m.span() for m in TOKEN.finditer(text) if not m[0].isalpha()]
    return sorted(set(found))


def without_overlaps(found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Of overlapping findings the longest, in order."""
    kept = []
    for start, end, score in sorted(found, key=lambda s: (s[0] - s[1], s[0])):
        at = bisect.bisect(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, score))
    return kept


def in_login(text: str, start: int, end: int) -> bool:
    """Whether a value stands right before the host of a URL, as passwords and access tokens do."""
    return text[end:end + 1] == "@" and bool(LOGIN_BEFORE.search(text, max(0, start - 200), start))


def describe(text: str, start: int, end: int, words: frozenset[str]) -> list[float]:
    """The features of one candidate: the value itself, what it looks like and what stands around it."""
    value = text[start:end]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    lower, covered = value.lower(), np.zeros(len(value), bool)
    for i in range(len(value) - 2):
        for size in (7, 6, 5, 4, 3):
            if lower[i:i + size] in words:
                covered[i:i + size] = True
                break
    before, after = text[max(0, start - 60):start], text[end:end + 20]
    login = in_login(text, start, end)
    if login:
        before, after = ":", ""
    near = " ".join([*before.lower().split()[-4:], *after.lower().split()[:1]])
    return [float(min(len(value), 200)), sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(value),
            kinds.count("d") / len(value), len(set(value)) / min(len(value), 64), float(covered.mean()),
            float(sum(value.count(c) for c in "/.@") + (before[-1:] in "/@." and bool(before)) + (after[:1] in ("@", "/"))),
            float(login or any(name in near for name in SECRET_NAMES)), float(before.rstrip("\"' \t")[-1:] in ("=", ":")),
            float(before[-1:] in ("'", '"'))]


def known_label(text: str, start: int, end: int) -> int | None:
    """1 for a documented key format or a mixed value given to a secret's name, 0 for look-alikes, else unknown."""
    value, before = text[start:end], text[max(0, start - 40):start].lower()
    if KNOWN_SECRET.fullmatch(value):
        return 1
    login = in_login(text, start, end)
    if HARMLESS.fullmatch(value) or (text[end:end + 1] == "@" and not login):
        return 0
    name = re.search(r"([a-z_\-]+)[\"']?\s*[:=]\s*[\"']?$", before)
    if (login or name and any(x in name[1] for x in SECRET_NAMES)) and re.search(r"\d", value) and len(set(value)) >= 8:
        return 1
    return None


def label_findings(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Candidates of ``texts`` with labels from known formats and names: ``text`` around them, ``start``, ``end``, ``label``."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                for start, end in candidates(text or ""):
                    if (known := known_label(text, start, end)) is not None:
                        low = max(0, start - 200)
                        rows.append((text[low:end + 200], start - low, end - low, known))
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.int32())
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["text", "start", "end", "label"])

    return texts.select(text_col).mapInArrow(label, "text string, start int, end int, label int")


def train_secret_model(
    findings: DataFrame,
    texts: DataFrame,
    text_col: str = "text",
    sample_rows: int = 20_000,
    dictionary_words: int = 5000,
    trees: int = 15,
    seed: int = 11,
) -> SecretModel:
    """Train the forest on labelled findings (columns as in :func:`label_findings`).

    At most about ``sample_rows`` findings are used.  The dictionary holds the
    most frequent words of three letters or more in ``texts``.  With a single label or none, every candidate gets it
    (secret, if there is none).
    """
    counted = (texts.select(F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word"))
               .where(F.length("word").between(3, 7)).groupBy("word").count())
    top = counted.where("count > 1").orderBy(F.desc("count"), "word").limit(dictionary_words).collect()
    words = frozenset(r["word"] for r in top)

    @F.arrow_udf("array<double>")
    def features(text: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        return pa.array([describe(*row, words) for row in zip(*(c.to_pylist() for c in (text, start, end)), strict=True)],
                        pa.list_(pa.float64()))

    labelled = findings.where("label IN (0, 1)")
    share = min(1.0, sample_rows / max(1, labelled.count()))
    drawn = F.pmod(F.xxhash64("text", "start"), F.lit(1_000_000)) < share * 1_000_000
    rows = stored(labelled.where(drawn).select(
        F.col("label").cast("double").alias("label"),
        features.asNondeterministic()("text", "start", "end").alias("values")), "secret-features")
    labels = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        leaf = np.zeros(1, np.int64)
        return SecretModel(words, [0], leaf - 1, np.zeros(1), leaf, leaf, np.array(labels or [1.0]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, minInstancesPerNode=3, seed=seed,
                                    featureSubsetStrategy="sqrt")
    model = forest.fit(rows.select("label", array_to_vector("values").alias("features")))
    return flat_forest(words, model)


def flat_forest(words: frozenset[str], model) -> SecretModel:
    """The nodes of a fitted forest as arrays."""
    roots, nodes = [], []

    def add(node) -> int:
        at = len(nodes)
        nodes.append(None)
        if node.getClass().getSimpleName() == "LeafNode":
            nodes[at] = (-1, 0.0, 0, 0, node.prediction())
        else:
            split = node.split()
            nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        return at

    for tree in model.trees:
        roots.append(add(tree._java_obj.rootNode()))
    return SecretModel(words, roots, *(np.array(c) for c in zip(*nodes, strict=True)))


def votes(model: SecretModel, values: np.ndarray) -> np.ndarray:
    """Share of the trees that take each row of features for a secret."""
    total = np.zeros(len(values))
    for root in model.roots:
        node = np.full(len(values), root)
        while (inner := model.feature[node] >= 0).any():
            at = node[inner]
            goes_left = values[inner, model.feature[at]] <= model.threshold[at]
            node[inner] = np.where(goes_left, model.left[at], model.right[at])
        total += model.secret[node]
    return total / len(model.roots)


def find_secrets(df: DataFrame, model: SecretModel, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """Add ``secrets``: start, end (in characters) and score of every candidate that the forest accepts,
    the longest where they overlap.

    Null and empty texts have none.  A column of that name is replaced.
    """

    @F.arrow_udf("array<struct<start int, end int, score double>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows, described, places = [[] for _ in texts], [], []
        for i, text in enumerate(texts.to_pylist()):
            for start, end in candidates(text or ""):
                described.append(describe(text, start, end, model.words))
                places.append((i, start, end))
        if places:
            for (i, start, end), score in zip(places, votes(model, np.array(described)).tolist(), strict=True):
                if score >= least_score:
                    rows[i].append((start, end, score))
        rows = [[{"start": start, "end": end, "score": score} for start, end, score in without_overlaps(row)] for row in rows]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))

    return df.withColumn("secrets", scan.asNondeterministic()(F.col(text_col)))


def mask_secrets(df: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every finding in the column ``secrets`` by ``mask`` and drop that column."""
    piece = F.expr(f"""aggregate(secrets, struct('' AS done, 0 AS at), (s, x) -> struct(
        concat(s.done, substring(`{text_col}`, s.at + 1, x.start - s.at), '{mask}') AS done, x.end AS at),
        s -> concat(s.done, substring(`{text_col}`, s.at + 1)))""")
    masked = F.when(F.size("secrets") > 0, piece).otherwise(F.col(text_col))
    return df.withColumn(text_col, masked).drop("secrets")
