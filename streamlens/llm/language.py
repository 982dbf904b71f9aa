"""Language of a text: first its family, then one language within it.

Texts become counts of hashed character trigrams. A linear support vector
machine per language family picks the family; within it, one machine for each
pair of languages separates the close relatives, and the language that wins
most of its duels is the answer. The machines are fitted on a bounded sample
of labelled rows; predictions use the text alone.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows

UNDETERMINED = "und"
# Families by ISO 639-1 code; a language that is not listed is its own family.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl nn no sv yi",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Celtic": "br cy ga gd",
    "Baltic": "lt lv",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
SIZE = 4096
_LETTER = re.compile(r"[^\W\d_]")
_CHUNK = 1 << 20


def has_letter(text: str | None) -> bool:
    # The pattern also finds number signs such as a raised two.
    return bool(text) and any(found[0].isalpha() for found in _LETTER.finditer(text))


def trigram_vector(text: str) -> np.ndarray:
    """Square roots of hashed trigram counts of the whole text, length one."""
    counts = np.zeros(SIZE, dtype=np.int64)
    for at in range(0, len(text), _CHUNK):
        part = f" {text[at:at + _CHUNK + 2].lower()} "
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        mixed = (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA77)) ^ (c[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=SIZE)
    vector = np.sqrt(counts, dtype=np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, the
    offset last, by accelerated gradient steps; both classes weigh alike."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, dtype=np.float32)
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y * share
        slope = np.append(-2 * (short @ x) + decay * ahead[:-1], -2 * short.sum())
        new = ahead - slope / 4
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Machines by family and by pair of languages of one family."""

    families: dict[str, list[str]]
    family_machines: dict[str, np.ndarray] = field(default_factory=dict)
    pair_machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); undetermined with score 0 for a text
        that is null or has no letter."""
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        x = trigram_vector(text)
        side = lambda w: float(x @ w[:-1] + w[-1])
        sure = lambda margin: 1 / (1 + float(np.exp(-4 * margin)))
        score, family = 1.0, next(iter(self.families))
        if len(self.families) > 1:
            margins = {name: side(w) for name, w in self.family_machines.items()}
            family = max(margins, key=margins.get)
            score = sure(margins[family])
        wins = dict.fromkeys(self.families[family], 0)
        least = dict.fromkeys(wins, np.inf)
        for (a, b), w in self.pair_machines.items():
            if a in wins:
                margin = side(w)
                wins[a if margin >= 0 else b] += 1
                least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(wins, key=lambda name: (wins[name], least[name]))
        return best, score * (sure(least[best]) if len(wins) > 1 else 1.0)


def fit(docs: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Fit the machines on about ``sample_rows`` rows with text and lang, an
    equal share for each language (all rows of a language that has fewer). The
    sample is drawn by a hash of doc_id, so it does not depend on partitions."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), "doc_id", F.col("text").cast("string").alias("text"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw, chosen = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)), F.lit(False)
    for lang, count in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < min(1_000_000, 1e6 * sample_rows / len(counts) / count)))
    schema = pa.schema([("lang", pa.string()), ("vector", pa.binary())])

    def work(batches):
        yield from batched(((lang, trigram_vector(text).astype(np.float16).tobytes())
                            for lang, text in rows(batches, "lang", "text") if has_letter(text)), schema)

    sample = labelled.where(chosen).select("lang", "text").mapInArrow(work, "lang string, vector binary").collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.vector)))
    x = np.array([np.frombuffer(r.vector, dtype=np.float16) for r in sample], dtype=np.float32).reshape(-1, SIZE)
    lang = np.array([r.lang for r in sample])
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang.tolist())):
        families.setdefault(_FAMILY.get(name, name), []).append(name)
    model = LanguageModel(families)
    for name, members in families.items():
        if len(families) > 1:
            model.family_machines[name] = fit_machine(x, np.isin(lang, members))
        for a, b in itertools.combinations(members, 2):
            own = np.isin(lang, [a, b])
            model.pair_machines[a, b] = fit_machine(x[own], lang[own] == a)
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row's whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def work(batches):
        yield from batched(((doc, *model.predict(text)) for doc, text in rows(batches, "doc_id", "text")),
                           schema, 10_000)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
               .mapInArrow(work, "doc_id long, lang_pred string, score double")


def keep_determined(docs: DataFrame, model: LanguageModel, least_score: float = 0.0) -> DataFrame:
    """The rows whose text is in some learned language with at least
    ``least_score``, that language as their ``lang``; all other columns stay
    as they are."""
    def work(batches):
        for batch in batches:
            found = [model.predict(text) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("lang")
            told = batch.set_column(at, batch.schema.field(at), pa.array([lang for lang, _ in found], batch.schema.field(at).type))
            yield told.filter(pa.array([lang != UNDETERMINED and score >= least_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(work, docs.schema)
