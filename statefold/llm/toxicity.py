"""Toxicity by a weighted finite-state grammar over clauses.

Words are read into classes: insult, threat, target, negation and reported speech. The grammar is a
composition of small transducers, each of which reads what the one before wrote. A transducer is opened by a
word of its class, stays open for a few words, and marks the insults and threats that it meets meanwhile as
targeted, negated or reported. Some read a clause from its start and some from its end, so that the order of
words may vary while a negation covers what it belongs to. A threat needs a target. The marked matches, not
single words, are scored; the weight of each mark is learned from labelled texts, and so is the list of insults.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")

#: Words of the closed classes in English, German, French and Spanish.
CLASSES = {
    "T": "kill hurt beat destroy burn stab shoot strangle töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir quemar",
    "Y": "you your yours yourself du dich dir dein deine euch ihr tu te toi ton ta vous votre tú ti tus usted ustedes vosotros",
    "N": "not no never nobody nothing neither nor without nicht kein keine keiner nie niemand ohne ne pas jamais aucun sans nunca jamás ningún sin",
    "R": "said says saying called calls wrote writes reported claimed quoted sagte sagt nannte schrieb behauptete dit disait appelé écrit dijo dice llamó escribió",
}
CLOSED = {word: kind for kind, words in CLASSES.items() for word in words.split()}

#: Insults known from the start; labelled texts add to them and may clear them.
INSULTS = (
    "idiot idiots stupid dumb moron morons loser losers scum trash pathetic worthless disgusting clown fool jerk ugly filthy "
    "dumm dummkopf trottel arschloch abschaum versager idioten "
    "stupide imbécile crétin connard salaud ordure minable "
    "estúpido estúpida imbécil idiota idiotas basura escoria patético inútil"
).split()

#: Lengths of the word beginnings that may stand for all words of an inflected insult.
STEMS = (4, 5, 6)
WORDS_KEPT = 500_000

#: A grammar is learned from the texts of at most so many labels.
MOST_LABELS = 12_000


def terms(word: str) -> list[str]:
    """What a word may be listed under: itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


@dataclass(frozen=True)
class Scope:
    """A transducer that adds ``mark`` to the insults and threats up to ``reach`` words after a word of class ``opens``.

    Its state is the number of words for which it stays open; a word of class ``closes`` shuts it.
    """

    mark: str
    opens: str
    reach: int
    closes: str = ""

    def rewrite(self, clause: list[str]) -> list[str]:
        left, out = 0, []
        for symbol in clause:
            is_new = left and symbol[0] in "IT" and self.mark not in symbol
            out.append(symbol + self.mark if is_new else symbol)
            left = self.reach if symbol[0] == self.opens else 0 if symbol[0] in self.closes else max(0, left - 1)
        return out


#: Read from the start of a clause. A negation ends where somebody is addressed: "he did not come you idiot".
FORWARD = (Scope("n", "N", 4, closes="Y"), Scope("r", "R", 40), Scope("y", "Y", 8))

#: Read from its end: "an idiot you are not she wrote".
BACKWARD = (Scope("n", "N", 3), Scope("r", "R", 40), Scope("y", "Y", 8))


@dataclass
class Grammar:
    """Insults with their weights, the weight of each kind of match, and the store of read words."""

    insults: dict[str, float]
    weights: np.ndarray | None = None
    known: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self, text: str) -> str:
        """The class of each of the text's words and clause ends; neutral words are spaces."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        tokens = TOKEN.findall(text.lower())
        for word in set(tokens).difference(self.known):
            if len(word) == 1 and word in ".!?;\n":
                self.known[word] = "."
            elif any(t in self.insults for t in terms(word)):
                self.known[word] = "I"
            else:
                self.known[word] = CLOSED.get(word, " ")
        return "".join(map(self.known.__getitem__, tokens))

    def matches(self, text: str) -> np.ndarray:
        """How much the text holds of: any match, insults, threats at a target, and matches that are
        targeted, negated and reported; counts as logarithms.
        """
        counts = dict.fromkeys("ITynr", 0)
        for clause in self.read(text).split("."):
            if "I" in clause or "T" in clause:
                symbols = list(clause)
                for scope in FORWARD:
                    symbols = scope.rewrite(symbols)
                symbols.reverse()
                for scope in BACKWARD:
                    symbols = scope.rewrite(symbols)
                for match in symbols:
                    if match[0] == "I" or match[0] == "T" and "y" in match:
                        for mark in match:
                            counts[mark] += 1
        return np.array([float(counts["I"] > 0), *np.log1p(list(counts.values()))])

    def score(self, text: str) -> float:
        """The likelihood, from 0 to 1, that the text is toxic."""
        return float(1 / (1 + np.exp(-(self.weights[0] + self.matches(text) @ self.weights[1:]))))


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Terms that toxic texts use and clean ones don't, with the logarithm of the ratio.

    Of a toxic text's uses of a term the last one counts, and of those with the same word before it
    one, so that the words of a text with many copies don't pass for insults.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, str, int]] = Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = TOKEN.findall((text or "").lower())
                if label:
                    found = {t: (t, before, 1) for before, w in zip(["", *words], words, strict=False) for t in terms(w)}.values()
                else:
                    found = {(t, "", 0) for w in set(words) for t in terms(w)}
                seen.update(found)
        rows = list(zip(*((*k, n) for k, n in seen.items()), strict=True)) or [[], [], [], []]
        kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(rows, kinds, strict=True)], ["term", "before", "label", "n"])

    sizes = dict(labelled.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 1.0)
    counts = labelled.mapInArrow(counted, "term string, before string, label int, n long")
    pairs = counts.groupBy("term", "before", "label").agg(F.sum("n").alias("n"))
    number = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    terms_seen = pairs.groupBy("term").agg(F.least(F.sum("label"), number(1)).alias("toxic"), number(0).alias("clean"))
    uses = F.col("toxic") + F.col("clean")
    ratio = F.ln((F.col("toxic") + 0.5) / (toxic + 1.0) / ((F.col("clean") + 0.5) / (clean + 1.0)))
    # the likelihood of such a split by chance, against the number of terms that are tried
    surprise = F.col("toxic") * F.ln(F.greatest("toxic", F.lit(1)) / (uses * share)) + F.col("clean") * F.ln(
        F.greatest("clean", F.lit(1)) / (uses * (1 - share))
    )
    chosen = (F.col("toxic") >= 3) & (ratio >= 3.0) & (surprise >= 14.0)
    # all that stand out are kept; the bound on labelled texts bounds them too
    found = terms_seen.where(chosen | F.col("term").isin(INSULTS)).select("term", ratio.alias("ratio"))
    ratios = {row["term"]: row["ratio"] for row in found.collect()}
    return {t: r for t, r in (dict.fromkeys(INSULTS, 1.0) | ratios).items() if r > 0}


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge on all weights but the first."""
    x = np.column_stack([np.ones(len(features)), features])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[ridge] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (labels - p) - penalty @ w)
        w = w + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def chosen_labels(ids: DataFrame, most_rows: int) -> DataFrame:
    """At most ``most_rows`` of the different rows of ``doc_id, label``, by a hash of the id."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)


def labelled_texts(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_LABELS) -> DataFrame:
    """The rows of ``doc_id, text, label`` from which a grammar is learned, for texts and labels in tables of their own.

    Labels are chosen by ids alone and then sent to the texts, so that no text is shuffled. As in a
    join of the two tables, a label that is there twice gives its text twice.
    """
    counted = labels.where("label is not null").groupBy("doc_id", "label").agg(F.count(F.lit(1)).alias("copies"))
    chosen = chosen_labels(counted.join(documents.select("doc_id"), "doc_id", "left_semi"), most_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.select("doc_id", "text", "label", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def fit_toxicity(labelled: DataFrame, most_rows: int = MOST_LABELS) -> Grammar:
    """Learn a grammar from rows of ``doc_id, text, label`` (1 toxic, 0 clean; null is left out).

    At most ``most_rows`` labelled rows are used, chosen by a hash of their id. Without rows of
    both labels every text gets the share of toxic ones, or 0.
    """
    ids = labelled.where("label is not null").select("doc_id", "label").distinct()
    chosen = F.broadcast(chosen_labels(ids, most_rows))
    sample = labelled.select("doc_id", "text", "label").join(chosen, ["doc_id", "label"]).select("text", F.col("label").cast("int"))
    grammar = Grammar(learn_insults(sample))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [grammar.matches(t or "").tolist() for t in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(rows, pa.list_(pa.float64())), batch["label"]], ["features", "label"])

    rows = sample.mapInArrow(matched, "features array<double>, label int").toPandas()
    labels = rows["label"].to_numpy(float)
    if len(set(labels)) < 2:
        share = labels.mean() if len(labels) else 0.0
        grammar.weights = np.array([30.0 * (2 * share - 1), *[0.0] * 6])
    else:
        grammar.weights = fit_weights(np.stack(rows["features"]), labels)
    grammar.known.clear()
    return grammar


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The toxicity of a whole text from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t or "") for t in texts], dtype=float)

    return score(text)
