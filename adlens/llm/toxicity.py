"""Toxic language scored by a weighted finite-state grammar.

Words become symbols (insult, threat, target, negation, report, other). Small transducers, composed into one, then relabel insults and
threats by their clause: aimed at someone, negated or reported. The weights of the labels are learnt, as are insults
that no list holds: stems that cover toxic texts and hardly any others, and families, stems that ordinary texts
hold now and then but toxic ones in several forms within few words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.labelled import held_out, sample_ids, sampled_texts

SAMPLE = 6_000  # most toxic and most other texts to learn from
STEM = 4  # letters of the shortest stem
CANDIDATES = 1_000  # most stems to choose from, those of the most toxic texts
FORMS = 2  # different words of a family that make it an insult,
WORDS_A_FORM = 200  # if there is at least one for so many words of the text

WORDS = {
    "insult": ["idiot", "idiots", "moron", "morons", "imbecile", "imbeciles", "scum", "loser", "losers", "stupid", "pathetic", "worthless",
               "disgusting", "trash", "clown", "clowns"],
    "threat": ["kill", "hurt", "destroy", "murder", "strangle", "stab"],
    "target": ["you", "your", "he", "she", "they", "him", "her", "them", "du", "ihr", "tu", "vous", "usted"],
    "negation": ["not", "never", "no", "nobody", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca"],
    "report": ["said", "called", "wrote", "quoted", "claimed", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"],
}
LABELS = ["insult", "threat", "aimed insult", "aimed threat", "negated", "reported"]
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]")


@dataclass(frozen=True)
class Transducer:
    """arcs maps (state, symbol) to (next state, output); other symbols pass and lead to ``fall[state]``."""

    arcs: dict[tuple[str, str], tuple[str, str]]
    fall: dict[str, str]
    start: str

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        return self.arcs.get((state, symbol), (self.fall[state], symbol))


NEGATION = Transducer(  # reaches two words on
    {("", "negation"): ("two", "other"), ("one", "negation"): ("two", "other"), ("two", "negation"): ("two", "other")}
    | {(s, x): ("", "negated") for s in ("one", "two") for x in ("insult", "threat")}, {"": "", "two": "one", "one": ""}, "")
REPORT = Transducer(  # reaches to the end of the clause
    {("", "report"): ("reported", "other")} | {("reported", x): ("reported", "reported") for x in ("insult", "threat")},
    {"": "", "reported": "reported"}, "")
TARGET = Transducer(
    {("", "target"): ("aimed", "other")} | {("aimed", x): ("aimed", f"aimed {x}") for x in ("insult", "threat")},
    {"": "", "aimed": "aimed"}, "")


def compose(*parts: Transducer) -> Transducer:
    """One transducer that feeds each part's output to the next."""
    symbols, start = [*WORDS, "other"], "/".join(p.start for p in parts)
    arcs, todo, seen = {}, [tuple(p.start for p in parts)], set()
    while todo:
        states = todo.pop()
        if states in seen:
            continue
        seen.add(states)
        for symbol in symbols:
            after, out = [], symbol
            for part, state in zip(parts, states, strict=True):
                state, out = part.step(state, out)
                after.append(state)
            arcs["/".join(states), symbol] = "/".join(after), out
            todo.append(tuple(after))
    return Transducer(arcs, {}, start)


GRAMMAR = compose(NEGATION, REPORT, TARGET)


@dataclass
class ToxicityModel:
    """Learnt stems beside the word lists, and the weight of each label."""

    stems: list[str]
    weights: np.ndarray
    bias: float
    families: tuple[str, ...] = ()

    def __post_init__(self):
        self.symbols = {w: symbol for symbol, words in WORDS.items() for w in words}
        sought = [*WORDS["insult"], *WORDS["threat"], *self.stems, *self.families]
        self.pattern = f"(?i)(?:{'|'.join(map(re.escape, sought))})" if sought else None

    def insults(self, text: str) -> tuple[str, ...]:
        """The stems that are insults in this text: families only if it holds several forms of them within few words."""
        if not self.families:
            return tuple(self.stems)
        words = WORD.findall(text.lower())
        forms = Counter(f for w in set(words) for f in self.families if w.startswith(f))
        return (*self.stems, *(f for f, n in forms.items() if n >= FORMS and n * WORDS_A_FORM >= len(words)))

    def symbol(self, word: str, insults: tuple[str, ...]) -> str:
        return self.symbols.get(word) or ("insult" if word.startswith(insults) else "other")

    def labels(self, text: str) -> Counter:
        """How often each label occurs in the clauses that hold an insult or threat."""
        found, at, insults = Counter(), 0, self.insults(text)
        pattern = re.compile(self.pattern)
        while hit := pattern.search(text, at):
            stop = CLAUSE_END.search(text, hit.end())
            begin, end = at + max((m.end() for m in CLAUSE_END.finditer(text[at:hit.start()])), default=0), stop.end() if stop else len(text)
            state = GRAMMAR.start
            for word in WORD.findall(text[begin:end].lower()):
                state, out = GRAMMAR.arcs[state, self.symbol(word, insults)]
                if out in LABELS:
                    found[out] += 1
            at = end
        return found

    def features(self, column: pa.Array) -> np.ndarray:
        """Damped label counts; most texts hold no listed word and are left after one fast scan."""
        x = np.zeros((len(column), len(LABELS)))
        if not self.pattern:
            return x
        hits = pc.match_substring_regex(column.cast(pa.large_string()).fill_null(""), self.pattern).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(hits):
            found = self.labels(column[int(i)].as_py())
            x[i] = [np.log1p(found[k]) for k in LABELS]
        return x

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def cover_stems(docs_of: dict[tuple[str, bool], set[int]], harmless: Counter, toxic: set[int]) -> list[tuple[str, bool]]:
    """Choose stems so that together they explain the toxic texts, each by texts that no earlier one explains.

    Ordinary words of a toxic text that was copied often never explain anything new and stay out.
    """
    chosen, left, least = [], set(toxic), max(4, len(toxic) // 500)
    while left:
        gain = lambda s: (len(docs_of[s] & left) - 20 * harmless[s], -len(s[0]), s)
        best = max(docs_of, key=gain, default=None)
        if best is None or gain(best)[0] < least:
            break
        chosen.append(best)
        left -= docs_of.pop(best)
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample: int = SAMPLE) -> ToxicityModel:
    """Learn stems and label weights from at most ``sample`` toxic and as many other texts; held-out documents take no part.

    Without labels or texts, the model has the word lists and their usual weights.
    """
    usable = labels.where(~held_out(id_col))
    texts = sampled_texts(docs, {"toxic": sample_ids(usable.where(F.col(label_col) == 1), id_col, sample),
                                 "other": sample_ids(usable.where(F.col(label_col) == 0), id_col, sample)}, id_col, text_col)
    listed = ToxicityModel([], np.zeros(len(LABELS)), 0.0)
    # The grammar reads whole words, so a text with "closer" still teaches although "loser" is listed.
    unexplained = _features(texts, listed, [id_col, "sample", "text"]).where(~F.exists("label counts", lambda n: n > 0))
    words = unexplained.select(id_col, "sample", F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1).alias("words"))
    forms = (words.select(id_col, "sample", F.size("words").alias("n"), F.explode(F.array_distinct("words")).alias("word"))
             .where(f"length(word) >= {STEM}").select("*", F.explode(F.array_distinct(F.array(
                 *[F.substring("word", 1, n) for n in (STEM, STEM + 1, STEM + 2)]))).alias("stem"))
             .groupBy(id_col, "sample", "n", "stem").agg(F.count("*").alias("forms")))
    several = F.expr(f"forms >= {FORMS} and forms * {WORDS_A_FORM} >= n")
    stems = forms.select(id_col, "sample", "stem", F.explode(F.when(several, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))).alias("family"))
    usual = stems.groupBy("stem", "family").agg(F.count_if(F.col("sample") == "toxic").alias("toxic"),
                                                F.count_if(F.col("sample") == "other").alias("other"))
    telling = usual.where("toxic >= 2 and toxic > 20 * other").orderBy(F.desc("toxic"), "family", "stem").limit(CANDIDATES)
    found = stems.where("sample = 'toxic'").join(F.broadcast(telling), ["stem", "family"]).select(
        "stem", "family", id_col, "other").distinct().toArrow()
    docs_of, harmless = defaultdict(set), Counter()
    for stem, family, doc, other in zip(*(found[c].to_pylist() for c in ("stem", "family", id_col, "other")), strict=True):
        docs_of[stem, family].add(doc)
        harmless[stem, family] = other
    chosen = cover_stems(docs_of, harmless, set().union(*docs_of.values()))
    model = ToxicityModel([s for s, family in chosen if not family], np.zeros(len(LABELS)), 0.0,
                          tuple(s for s, family in chosen if family))
    rows = _features(texts.select("sample", "text"), model, ["sample"]).drop("text").toArrow()
    x, y = np.array(rows["label counts"].to_pylist()).reshape(-1, len(LABELS)), np.array(rows["sample"].to_pylist()) == "toxic"
    return _fit_weights(model, x, y)


def _fit_weights(model: ToxicityModel, x: np.ndarray, y: np.ndarray) -> ToxicityModel:
    """Logistic regression by Newton steps, drawn towards sensible weights where examples are few."""
    usual = np.array([4.0, 3.0, 5.0, 5.0, 0.5, 1.0, -3.0])
    design, w = np.column_stack([x, np.ones(len(x))]), usual.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(len(w))
        w = w - np.linalg.solve(hessian, design.T @ (p - y) + (w - usual))
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def _features(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(list(model.features(batch.column(text_col))), pa.list_(pa.float64()))],
                                             names=[*keep, "label counts"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*[f"`{c}`" for c in {*keep, text_col}]).mapInArrow(measure, fields + "`label counts` array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add the column toxicity, 0 to 1, to every row but leave out the text. Null and empty texts get the base score."""
    kept = [c for c in docs.columns if c not in (text_col, "toxicity")]
    weights = sum((F.get("label counts", F.lit(i)) * F.lit(float(w)) for i, w in enumerate(model.weights)), F.lit(model.bias))
    return _features(docs, model, kept, text_col).withColumn("toxicity", 1 / (1 + F.exp(-weights))).drop("label counts")
