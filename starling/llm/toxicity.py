"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers are composed.  The word transducer turns a text into symbols:
insult, threat, target, negation, reported speech and clause end.  The clause
transducer reads these symbols, remembers within a clause which of target,
negation and reported speech it has seen, and gives each insult or threat a kind,
such as "insult aimed at somebody" or "insult in reported speech".  A logistic
model weighs what the kinds add up to, so matched clauses are scored, not words.

Insults and threats are word beginnings learnt from labelled documents, next to
short lists of common ones.  An insult marks a text wherever it stands; a threat,
such as "hurt", only in a clause that names somebody.  Labels only serve to fit; a
score depends on the text alone.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_bytes
from starling.llm.pieces import KnownPieces, encode_column
from starling.runtime import cut_lineage
from starling.sources.tables import read_table

THRESHOLD = 0.7
FIT_DOCUMENTS = 8_000
FIT_TASKS = 32
COUNTS_AT_ONCE = 500_000
SHORTEST, LONGEST = 3, 8
LEAST_PRECISION = 0.9
CAUTION = 1.0
SURE_TEXTS = 10
SKETCH = 8

INSULTS = "idiot idiots moron morons imbecile scumbag scum asshole bastard bitch loser dumbass retard arschloch idioten trottel wichser connard salaud salope abruti gilipollas cabrón imbécil".split()
THREATS = "kill murder stab strangle shoot umbringen töten abstechen tuer buter égorger matar matarte matarlos".split()
TARGETS = "you your yours yourself youre ya u he she they du dich dir ihr euch sie tu te toi vous il elle ils tú ti usted ustedes él ella ellos".split()
NEGATIONS = "not cannot never no none isnt arent dont wont nicht nie kein keine keinen pas jamais aucun aucune nunca jamás ni".split()
REPORTS = "said says say called calls claimed wrote quoted reported sagte sagt nannte schrieb zitierte dit disait appelé écrit dijo dice llamó escribió".split()

# Symbols of the word transducer; from FIRST_WORD on one for each insult, then one for each threat.
END, TARGET, NEGATION, REPORT, FIRST_WORD = range(5)
# Clause kinds: what a clause has around an insult, and the same for threats.
PLAIN, AIMED, NEGATED, REPORTED = range(4)
# Weights of the kinds before any label is seen, insults then threats, and the bias.
PRIOR = np.array([7.0, 8.0, 4.0, 3.0, 1.5, 8.0, 2.0, 2.0, -5.0])
PRIOR_STRENGTH = 0.05
SATURATION = 1.5  # further matches of a kind add less and less
WORD = re.compile(r"\w+n['’]t\b|\w+|[.!?;:\n]")
CLAUSE = re.compile(r"[^.!?;:\n]+")
SOMEBODY = frozenset(TARGETS)
COUNT_SCHEMA = pa.schema([("aimed", pa.bool_()), ("start", pa.string()), ("bad", pa.int64()), ("good", pa.int64())])


def whole_words(words: list[str]) -> dict[str, float]:
    return {f"{w}$": 1.0 for w in words}


@dataclass
class Grammar:
    """Beginnings of insults and threats with their weights (``$`` ends a whole word), and the weights of clause kinds."""

    insults: dict[str, float]
    weights: list[float]
    threats: dict[str, float] = field(default_factory=lambda: whole_words(THREATS))


class WordTransducer:
    """Turns pieces of text into symbols; words without a meaning in the grammar give none."""

    def __init__(self, grammar: Grammar):
        self.first_threat = FIRST_WORD + len(grammar.insults)
        self.weights = [*grammar.insults.values(), *grammar.threats.values()]
        self.insults = {start: FIRST_WORD + k for k, start in enumerate(grammar.insults)}
        self.threats = {start: self.first_threat + k for k, start in enumerate(grammar.threats)}
        self.others = dict.fromkeys(".!?;:\n", END)
        for words, symbol in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)):
            self.others.update(dict.fromkeys(words, symbol))
        self.known = KnownPieces(self.pieces)

    def word(self, word: str) -> int | None:
        if (symbol := self.others.get(word)) is not None:
            return symbol
        if word[-2:] in ("'t", "’t"):  # isn't, won't
            return NEGATION
        for starts in (self.insults, self.threats):
            for start in beginnings(word):
                if (symbol := starts.get(start)) is not None:
                    return symbol
        return None

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[s for w in WORD.findall(text.lower()) if (s := self.word(w)) is not None] for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((s for x in found for s in x), np.int32, int(counts.sum())), counts


def beginnings(word: str) -> list[str]:
    """Beginnings of a word that the lexicon may hold, each shorter than the word, and the whole word with its end mark."""
    return [word[:n] for n in range(SHORTEST, min(LONGEST + 1, len(word)))] + [word + "$"]


def clause_sums(symbols: list[int], words: WordTransducer) -> np.ndarray:
    """Summed weights of a text's insults and threats by clause kind."""
    sums = np.zeros(len(PRIOR) - 1)
    seen: set[int] = set()
    held: list[tuple[int, float, bool]] = []

    def close() -> None:
        for base, weight, negated in held:
            kind = REPORTED if REPORT in seen else NEGATED if negated else AIMED if TARGET in seen else PLAIN
            sums[base + kind] += weight

    for symbol in symbols:
        if symbol == END:
            if held:
                close()
                held = []
            seen.clear()
        elif symbol >= FIRST_WORD:
            # A negation only reaches what follows it.
            held.append((4 if symbol >= words.first_threat else 0, words.weights[symbol - FIRST_WORD], NEGATION in seen))
        else:
            seen.add(symbol)
    close()
    return sums


def text_features(column: pa.Array, words: WordTransducer) -> np.ndarray:
    """One row of clause features for every text, with a constant last."""
    symbols, offsets = encode_column(column, words.known)
    features = np.zeros((len(column), len(PRIOR)))
    features[:, -1] = 1
    hit = np.concatenate(([0], np.cumsum(symbols >= FIRST_WORD)))
    for row in np.flatnonzero(hit[offsets[1:]] > hit[offsets[:-1]]).tolist():
        features[row, :-1] = 1 - np.exp(-SATURATION * clause_sums(symbols[offsets[row] : offsets[row + 1]].tolist(), words))
    return features


def distinct_texts(texts: DataFrame) -> list:
    """The doc_id of each text of ``texts(doc_id, text)`` but near copies: texts that share one of their smallest five-word shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sketches = []
            for text in batch.column("text").to_pylist():
                words = re.findall(r"\w+", (text or "").lower())
                sketches.append(sorted({zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))})[:SKETCH])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "sketch"])

    kept, seen = [], set()
    # A few numbers for each document of the bounded fit.
    for row in sorted(texts.mapInArrow(run, "doc_id long, sketch array<long>").collect()):
        if seen.isdisjoint(row.sketch):
            kept.append(row.doc_id)
        seen.update(row.sketch)
    return kept


def count_beginnings(texts: DataFrame) -> DataFrame:
    """``(aimed, start, bad, good)``: toxic and clean texts of ``texts(text, toxic)`` with each word beginning.

    With ``aimed``, only words in clauses that name somebody count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            rows = [(aimed, start, n * toxic, n * (1 - toxic)) for toxic, c in enumerate(counts) for (aimed, start), n in c.items()]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_pylist([dict(zip(("aimed", "start", "bad", "good"), row)) for row in rows], COUNT_SCHEMA)

        for batch in by_bytes(batches, "text"):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words: tuple[set[str], set[str]] = set(), set()
                for clause in CLAUSE.findall((text or "").lower()):
                    found = re.findall(r"\w+", clause)
                    words[0].update(found)
                    if not SOMEBODY.isdisjoint(found):
                        words[1].update(found)
                for aimed in (False, True):
                    counts[toxic > 0].update({(aimed, b) for w in words[aimed] for b in beginnings(w)})
                if len(counts[0]) + len(counts[1]) > COUNTS_AT_ONCE:
                    yield flush()
        yield flush()

    parts = texts.select("text", "toxic").mapInArrow(run, "aimed boolean, start string, bad long, good long")
    return parts.groupBy("aimed", "start").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


def learn_words(texts: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Beginnings of insults and of threats in ``texts(doc_id, text, toxic)``, with weights between 0 and 1.

    A beginning counts when nearly all texts with it are toxic, and so often that
    among all beginnings tried less than one would do so by chance.  Near copies of
    toxic texts count once.  A threat counts only where it is aimed at somebody, and
    shares no beginning with an insult.
    """
    toxic, clean = distinct_texts(texts.where("toxic > 0").select("doc_id", "text")), texts.where("toxic <= 0").count()
    if not toxic or not clean:
        return whole_words(INSULTS), whole_words(THREATS)
    chosen = texts.sparkSession.createDataFrame([(i,) for i in toxic], "doc_id long")
    counted = cut_lineage(count_beginnings(texts.where("toxic <= 0").unionByName(texts.where("toxic > 0").join(F.broadcast(chosen), "doc_id", "left_semi"))))
    totals = {r.aimed: r for r in counted.groupBy("aimed").agg(F.count_if(F.col("bad") > 1).alias("tried"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()}
    tried = {aimed: max(1, r.tried) for aimed, r in totals.items()}
    # Where toxic texts are the longer ones, any rare word is likelier to stand in them.
    share = max([len(toxic) / (len(toxic) + clean)] + [r.bad / (r.bad + r.good + 1) for r in totals.values()])
    both = F.col("bad") + F.col("good")
    evidence = F.col("bad") * F.log(F.col("bad") / both / share) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / both / (1 - share))).otherwise(0.0)
    needed = F.when(F.col("aimed"), math.log(tried.get(True, 1))).otherwise(math.log(tried.get(False, 1))) + CAUTION
    strong = (F.col("bad") > 1) & (F.col("bad") >= LEAST_PRECISION * both) & (evidence > needed)
    listed = F.col("start").isin([*whole_words(INSULTS), *whole_words(THREATS)])
    rows = counted.withColumn("strong", strong).where(F.col("strong") | listed & (F.col("bad") > 1)).collect()  # few: what marks toxic texts beyond chance
    insults = {r.start: r for r in rows if not r.aimed}
    known = {r.start for r in rows if r.strong and not r.aimed}
    shorter = {b[:n] for b in known for n in range(SHORTEST, len(b) + 1)}
    threats = {r.start: r for r in rows if r.aimed and r.start not in shorter and known.isdisjoint(beginnings(r.start.rstrip("$")))}
    return lexicon(INSULTS, insults), lexicon(THREATS, threats)


def lexicon(listed: list[str], counts: dict[str, Row]) -> dict[str, float]:
    """Listed words and strong beginnings with their weights, but no listed word that is commoner in clean texts."""
    found = whole_words(listed)
    strong = {b for b, r in counts.items() if r.strong}
    longer: dict[str, list[str]] = {}
    for b in sorted(strong):
        longer.setdefault(b[:-1], []).append(b)
    for b in sorted(strong, key=lambda b: (len(b), b)):
        if any(b[:n] in strong for n in range(SHORTEST, len(b))):
            continue
        # The most exact beginning that still covers nearly the same texts.
        while nxt := [x for x in longer.get(b, []) if counts[x].bad >= 0.9 * counts[b].bad]:
            b = nxt[0]
        # A beginning seen in few texts weighs less.
        found[b] = min(1.0, counts[b].bad / SURE_TEXTS) * counts[b].bad / (counts[b].bad + counts[b].good)
    return {b: w for b, w in found.items() if b not in counts or counts[b].good <= counts[b].bad}


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic weights by Newton steps, drawn towards ``PRIOR`` where labels say little."""
    weights, ridge = PRIOR.copy(), PRIOR_STRENGTH * np.eye(len(PRIOR))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - toxic) + ridge @ (weights - PRIOR)
        bend = features.T @ (features * (p * (1 - p))[:, None]) + ridge
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
    return weights.tolist()


def fit_grammar(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> Grammar:
    """Fit on the whole texts of at most ``most`` documents with a label.

    ``labels`` holds ``doc_id`` and ``toxic``; a document with several labels is
    toxic if one says so, and null labels are ignored.  Of several texts with one
    doc_id the first in alphabetical order counts.  Without any labels the grammar
    keeps its short lists of words and its prior weights.
    """
    named = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    named = named.toDF("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(named), "doc_id")
    texts = cut_lineage(texts.repartition(FIT_TASKS, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")))
    insults, threats = learn_words(texts)
    grammar = Grammar(insults, PRIOR.tolist(), threats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTransducer(grammar)
        for batch in by_bytes(batches, "text"):
            features = text_features(batch.column("text"), words)
            yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), pa.array(features.tolist(), pa.list_(pa.float64()))], ["doc_id", "toxic", "features"])

    rows = sorted(texts.mapInArrow(run, "doc_id long, toxic int, features array<double>").collect())  # nine numbers for each document of the fit
    if not rows:
        return grammar
    return Grammar(insults, fit_weights(np.array([r.features for r in rows]), np.array([r.toxic > 0 for r in rows])), threats)


def scores(column: pa.Array, words: WordTransducer, weights: list[float]) -> np.ndarray:
    total = text_features(column, words) @ np.array(weights)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; null texts score like empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTransducer(grammar)
        for batch in by_bytes(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores(batch.column("text"), words, grammar.weights))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTransducer(grammar)
        for batch in by_bytes(batches, "text"):
            yield batch.filter(pa.array(scores(batch.column("text"), words, grammar.weights) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> F.col:
    """Documents whose labels never serve to fit: a third, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, fitted on the labels of the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    grammar = fit_grammar(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, grammar).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
