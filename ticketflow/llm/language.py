"""Language identification word by word, with a linear-chain random field.

A word's spelling (beginnings, endings, n-grams, and whether the lexicon knows
it) speaks for each language; learned transitions say how rarely a text changes
language between words. Forward-backward weighs both, so every word of a
code-switched text gets a probability per language, and a document gets the
language that most of its words have.

Features are hashed into tables of fixed size and summed in bulk over the
characters of many texts at once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.learning import fold, labelled_sample
from ticketflow.llm.storage import stored
from ticketflow.session import table

#: Documents per language that the model is trained on, at most.
SAMPLE_PER_LANGUAGE = 150
#: Characters of a text that is learned from, at most.
LONGEST_SAMPLE = 200_000
#: Lengths of n-grams; the space before and after a word counts, which marks its affixes.
LENGTHS = (2, 3, 4)
TABLE_BITS = 16
#: Texts are read in slices of about so many characters.
SLICE = 1 << 20
#: Words in a training sequence, and the longest stretch of one language in it.
SEQUENCE, STRETCH = 64, 40
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


@dataclass
class Words:
    """The words of some texts, in order, with the hashed features of each."""

    per_text: np.ndarray  # words in each text
    starts: np.ndarray  # first position of each word in `slots`
    slots: np.ndarray  # one row per n-gram length; slot 0 means none
    lexicon: np.ndarray  # slot of each whole word


def read_words(texts: list[str]) -> Words:
    """Find all words (runs of letters) of the texts and hash their features."""
    joined = "  ".join(["", *(t.lower() for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(~letter[1:] & letter[:-1]) + 1
    slots = np.zeros((len(LENGTHS), len(codes)), np.uint32)
    hashed, inside = codes, np.ones(len(codes), bool)
    for n in range(2, max(LENGTHS) + 1):
        hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        inside = inside[:-1] & letter[n - 2 : len(letter) - 1] if n > 2 else letter[:-1] | letter[1:]
        if n in LENGTHS:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            slots[LENGTHS.index(n), : len(hashed)] = np.where(inside, (mixed >> np.uint32(32 - TABLE_BITS)) | np.uint32(1), 0)
    lengths = np.array([len(t.lower()) + 2 for t in texts])
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    power = np.cumprod(np.full(len(codes), 0x9E3779B97F4A7C15, np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(codes.astype(np.uint64) * power)])
    # Equal words differ by a power of the multiplier; its inverse takes that out.
    undo = np.cumprod(np.full(len(codes), pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    lexicon = ((total[ends] - total[starts]) * undo[starts]) >> np.uint64(64 - TABLE_BITS)
    return Words(np.diff(bounds), np.maximum(starts - 1, 0), slots, lexicon)


def marginals(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over many sequences at once.

    `evidence` holds the log scores of all words, sequence after sequence.
    Returns each word's probabilities over the languages.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    running = np.searchsorted(-lengths[order], -np.arange(longest), side="left")  # sequences longer than t
    scores = np.exp(evidence - evidence.max(axis=1, keepdims=True, initial=-np.inf))
    move = np.exp(transitions)
    forward, backward = np.empty_like(scores), np.empty_like(scores)
    state = np.ones((len(lengths), scores.shape[1]), scores.dtype)
    for t in range(longest):
        at = first[: running[t]] + t
        state = (state[: running[t]] @ move if t else state[: running[t]]) * scores[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.zeros((0, scores.shape[1]), scores.dtype)
    for t in range(longest - 1, -1, -1):
        at = first[: running[t]] + t
        fresh = np.ones((running[t] - len(state), scores.shape[1]), scores.dtype)  # sequences that end here
        state = np.concatenate([state, fresh])
        backward[at] = state
        state = (state * scores[at]) @ move.T
        state /= state.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True)


def _parts(text: str) -> Iterator[str]:
    """A text in parts of bounded size, cut at spaces where there are any."""
    at = 0
    while len(text) - at > SLICE:
        cut = text.rfind(" ", at, at + SLICE)
        cut = cut if cut > at else at + SLICE
        yield text[at:cut]
        at = cut
    yield text[at:]


@dataclass
class LanguageField:
    """A fitted random field; its tables have a fixed size per language."""

    languages: list[str]
    ngrams: np.ndarray  # (table, language)
    lexicon: np.ndarray
    transitions: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        """Log scores of every word, per language."""
        total = self.ngrams[words.slots[0]]
        for slots in words.slots[1:]:
            total += self.ngrams[slots]
        found = np.add.reduceat(total, words.starts, axis=0) if len(words.starts) else total[:0]
        return found + self.lexicon[words.lexicon]

    def label_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words per text, and the language probabilities of all words in order."""
        words = read_words(texts)
        return words.per_text, marginals(self.evidence(words), words.per_text, self.transitions)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The main language of each text and the share of its words that speak for it."""
        parts = [(i, part) for i, text in enumerate(texts) for part in _parts(text)]
        parts.sort(key=lambda p: len(p[1]))  # texts of like length together
        words, shares = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        while parts:
            chosen, size = [], 0
            while parts and (not chosen or size + len(parts[-1][1]) < SLICE):
                size += len(parts[-1][1])
                chosen.append(parts.pop())
            counts, found = self.label_words([part for _, part in chosen])
            spoken = np.flatnonzero(counts)
            if len(spoken):
                owner = np.array([i for i, _ in chosen])[spoken]
                np.add.at(words, owner, counts[spoken])
                np.add.at(shares, owner, np.add.reduceat(found, (np.cumsum(counts) - counts)[spoken], axis=0))
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        spoken = np.flatnonzero(words)
        if len(spoken):
            shares = shares[spoken] / words[spoken, None]
            names[spoken] = np.array(self.languages, object)[shares.argmax(axis=1)]
            scores[spoken] = shares.max(axis=1)
        return names.tolist(), np.clip(scores, 0, 1)


def train_field(texts: list[str], labels: list[str], rounds: int = 40) -> LanguageField:
    """Train on texts of known language.

    Stretches of all texts are shuffled into sequences that switch language, so
    that transitions are learned too.
    """
    languages = sorted(set(labels))
    words, random = read_words(texts), np.random.default_rng(11)
    gold = np.repeat([languages.index(x) for x in labels], words.per_text)
    owner = np.repeat(np.arange(len(texts)), words.per_text)
    cuts = np.unique(np.concatenate([np.cumsum(random.integers(4, STRETCH, 2 * len(gold) // STRETCH + 1)), np.flatnonzero(np.diff(owner)) + 1]))
    stretches = np.split(np.arange(len(gold)), cuts[cuts < len(gold)])
    order = np.concatenate([stretches[i] for i in random.permutation(len(stretches))])
    lengths = np.full(-(-len(order) // SEQUENCE), SEQUENCE)
    lengths[-1] -= lengths.sum() - len(order)
    inner = np.ones(len(order) - 1, bool)  # neighbours within a sequence
    inner[np.cumsum(lengths)[:-1] - 1] = False
    target = np.eye(len(languages))[gold]
    pairs = np.zeros((len(languages),) * 2)
    np.add.at(pairs, (gold[order][:-1][inner], gold[order][1:][inner]), 1)

    size = len(languages)
    field = LanguageField(languages, *(np.zeros((1 << TABLE_BITS, size)) for _ in range(2)), np.zeros((size, size)))
    word_at = np.searchsorted(words.starts, np.arange(words.slots.shape[1]), side="right") - 1
    used = [(np.flatnonzero((s > 0) & (word_at >= 0)), s) for s in words.slots]
    steps = [np.full_like(a, 1e-6) for a in (field.ngrams, field.lexicon, field.transitions)]
    for _ in range(rounds):
        evidence = field.evidence(words)[order]
        found = marginals(evidence, lengths, field.transitions)
        error = np.empty_like(found)
        error[order] = found - target[order]
        near = found[:-1][inner][:, :, None] * np.exp(field.transitions) * found[1:][inner][:, None, :]
        expected = (near / near.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        gradients = [np.zeros_like(field.ngrams), np.zeros_like(field.lexicon), expected - pairs]
        for language in range(size):
            for at, slots in used:
                gradients[0][:, language] += np.bincount(slots[at], error[word_at[at], language], 1 << TABLE_BITS)
            gradients[1][:, language] = np.bincount(words.lexicon.astype(np.int64), error[:, language], 1 << TABLE_BITS)
        for value, gradient, step in zip((field.ngrams, field.lexicon, field.transitions), gradients, steps):
            gradient += 0.05 * value
            step += gradient**2
            value -= 0.2 * gradient / np.sqrt(step)
    field.ngrams[0] = 0
    return LanguageField(languages, *(a.astype(np.float32) for a in (field.ngrams, field.lexicon, field.transitions)))


def fit_languages(docs: DataFrame, labels: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageField | None:
    """Train on a bounded sample of labelled texts (`labels`: doc_id, label); None without any word.

    Texts of more than LONGEST_SAMPLE characters are not learned from.
    """
    docs = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_SAMPLE)
    rows = stored(labelled_sample(docs, labels, per_language), "language-sample").orderBy("doc_id").toArrow()
    texts = [t or "" for t in rows["text"].to_pylist()]
    if not any(map(str.isalpha, "".join(texts))):
        return None
    return train_field(texts, rows["label"].to_pylist())


def label_languages(docs: DataFrame, field: LanguageField | None) -> DataFrame:
    """One row per row of `docs`: doc_id, lang_pred, score.

    A text that is null or has no letter is `und` with score 0, and so is every
    text without a model.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            names, scores = field.predict(texts) if field else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def language_labels(docs: DataFrame, folds: int = 3, held: int = 1) -> DataFrame:
    """Learn from `lang` outside fold `held` and label every document.

    Returns doc_id, held_out, lang_pred and score.
    """
    known = docs.where(fold(F.col("doc_id"), folds) != held).select("doc_id", F.col("lang").alias("label"))
    return label_languages(docs, fit_languages(docs, known)).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language_labels(table(spark, folder, "documents"))
