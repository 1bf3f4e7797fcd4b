"""Language identification in two steps.

Linear support vector machines over hashed character n-grams first tell
language families apart, one family against another, and then the languages
within the chosen family in the same way.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.rows import pass_few_texts

#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "semitic": ("ar", "he", "mt"),
    "austronesian": ("id", "ms", "tl"),
}
UNDETERMINED = "und"
FEATURE_BITS, LONGEST_GRAM = 12, 4
#: Characters that are counted at a time; n-grams do not cross these borders.
BLOCK = 1 << 20
#: Labelled documents that the classifiers learn from, all languages together.
SAMPLE = 2400


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), code)


@functools.lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams of lower-cased letters, as roots with unit length; None without letters."""
    counts = np.zeros(1 << FEATURE_BITS, "int64")
    text = text or ""
    letters = 0
    for start in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[start : start + BLOCK].lower().encode("utf-32-le", "replace"), "<u4")
        is_letter = _is_letter()[codes]
        letters += int(is_letter.sum())
        codes = np.concatenate([[32], np.where(is_letter, codes, 32), [32]]).astype("uint32")
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]  # one blank between words
        gram = np.zeros(len(codes), "uint32")
        for n in range(LONGEST_GRAM):
            gram = gram[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    if not letters:
        return None
    roots = np.sqrt(counts)
    return (roots / np.linalg.norm(roots)).astype("float32")


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; ``y`` is 1 or -1.

    Dual coordinate descent.  Each class has the same weight, however many
    rows it has.  The last weight is the bias.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype("float32")
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    slack = share / cost
    norms, alpha, w = (x * x).sum(1) + slack, np.zeros(len(x)), np.zeros(x.shape[1], "float32")
    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (w @ x[i]) - 1 + slack[i] * alpha[i]) / norms[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w += np.float32(step * y[i]) * x[i]
    return w


@dataclass
class Duel:
    """One-versus-one machines among classes; the class with the best average wins."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, names: Sequence[str]) -> Duel:
        names = np.array(names, object)
        duel = cls(sorted(set(names)))
        for a, b in combinations(range(len(duel.classes)), 2):
            rows = np.flatnonzero((names == duel.classes[a]) | (names == duel.classes[b]))
            duel.weights[a, b] = fit_machine(x[rows], np.where(names[rows] == duel.classes[a], 1.0, -1.0))
        return duel

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class of each row and its score, 0 to 1."""
        if len(self.classes) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        won = np.zeros((len(x), len(self.classes)))
        for (a, b), w in self.weights.items():
            chance = 1 / (1 + np.exp(-np.clip(3 * (x @ w[:-1] + w[-1]), -30, 30)))
            won[:, a] += chance
            won[:, b] += 1 - chance
        best = won.argmax(1)
        return best, won[np.arange(len(x)), best] / (len(self.classes) - 1)


@dataclass
class LanguageModel:
    """A duel of families and, for each family, a duel of its languages."""

    families: Duel
    languages: dict[str, Duel]

    @classmethod
    def fit(cls, texts: Sequence[str | None], languages: Sequence[str]) -> LanguageModel | None:
        """Learns from labelled texts; those without letters teach nothing.  None if nothing is left."""
        known = [(x, name) for x, name in ((features(t), name) for t, name in zip(texts, languages, strict=True)) if x is not None]
        if not known:
            return None
        x, names = np.stack([k[0] for k in known]), [k[1] for k in known]
        of = np.array([family_of(name) for name in names], object)
        parts = {f: np.flatnonzero(of == f) for f in sorted(set(of))}
        return cls(Duel.fit(x, of), {f: Duel.fit(x[rows], [names[r] for r in rows]) for f, rows in parts.items()})

    def predict(self, texts: Sequence[str | None], batch: int = 256) -> tuple[list[str], list[float]]:
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        for start in range(0, len(texts), batch):
            found = [(k, x) for k, x in enumerate(map(features, texts[start : start + batch]), start) if x is not None]
            if not found:
                continue
            rows, x = np.array([k for k, _ in found]), np.stack([x for _, x in found])
            family, sure = self.families.predict(x)
            for f in set(family):
                duel, own = self.languages[self.families.classes[f]], np.flatnonzero(family == f)
                best, score = duel.predict(x[own])
                for row, b, s in zip(rows[own], best, score * sure[own], strict=True):
                    names[row], scores[row] = duel.classes[b], float(s)
        return names, scores


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learns from ``labelled`` (doc_id, text, lang): about ``sample`` documents, as many of each language.

    Rows without text or language teach nothing; None without any others.
    Which documents are drawn depends on a hash of doc_id and text only.
    """
    pass_few_texts(labelled.sparkSession)
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1e6
    rates = F.create_map(*[F.lit(v) for lang, n in sorted(sizes.items()) for v in (lang, sample / len(sizes) / n)])
    drawn = rows.where(chance < F.element_at(rates, F.col("lang"))).select("doc_id", "text", "lang").collect()
    drawn.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["text"]))
    return LanguageModel.fit([r["text"] for r in drawn], [r["lang"] for r in drawn])


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """``lang`` and ``score`` (0 to 1) of the whole text.

    ``und`` with score 0 if the text is null or has no letter, or if there is no model.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)
