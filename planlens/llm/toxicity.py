"""Scores how likely a text is toxic, learned by weak supervision.

Few texts have labels, and labels are noisy.  So labels only suggest *voters*: words, and patterns that match
how words begin, which toxic texts use more than others.  A voter that finds its word votes "toxic"; a text
long enough in which none does gets a "clean" vote from its silence; and a label, where there is one, is a
voter like the others.

A generative model of the votes then estimates, without looking at labels any further, how often each voter is
right and which voters say the same thing.  Rounds of expectation and maximisation run over all texts, labelled or not.
Voters that agree more than they should in toxic texts share their weight.  The model gives each text a
posterior label.  A linear classifier is trained on those labels; it sees many more words than there are voters, and it alone
scores texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import COUNTS, counter_rows, packed, stored, summed, unpacked
from .words import Words, blocks, mix, split_words

#: Everything in ASCII that is neither a letter nor a digit.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Bytes of a word's beginning that make a pattern.
_BEGINNINGS = (3, 4, 5, 6, 7)
#: Terms of toxic texts that are counted in the others, and those that the classifier sees.
_COUNTED, _SEEN = 20_000, 1024
VOTERS = 128
#: Words that a text needs for its silence to count as a vote.
_QUIET_WORDS = 20
_ROUNDS = 6
_NO_LABEL = 2


@dataclass
class _Terms:
    """The terms of a block of texts: each distinct word, and its beginnings."""

    words: Words
    which: np.ndarray  # the distinct word of each word
    terms: np.ndarray  # hashes, one row for each distinct word; 0 is no term

    @staticmethod
    def of(texts: pa.Array) -> _Terms:
        words = split_words(texts, _SEPARATORS, lower=True)
        _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        order = np.argsort(first)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        start, end = words.start[first[order]], words.end[first[order]]
        terms = np.zeros((len(start), len(_BEGINNINGS) + 1), np.uint64)
        for column, length in enumerate((0, *_BEGINNINGS)):
            long = end - start > length
            part = Words(words.data, start[long], start[long] + length if length else end[long], np.array([0, int(long.sum())]))
            terms[long, column] = mix(part.hashes() + np.uint64(length + 1))
        return _Terms(words, rank[which], terms)

    def present(self, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a text and a term in it.

        With a sorted array ``wanted``, terms are places in it, and the pairs are in order.
        """
        table, useful = self.terms, self.terms != 0
        if wanted is not None:
            place = np.minimum(np.searchsorted(wanted, table), max(len(wanted) - 1, 0))
            useful &= (wanted[place] == table) if len(wanted) else False
            table = place.astype(np.uint64)
        hit = useful.any(1)[self.which]
        texts, shift = self.words.text_of_word()[hit].astype(np.uint64), np.uint64(32)
        pairs = np.unique(texts << shift | self.which[hit].astype(np.uint64))
        text, word = pairs >> shift, (pairs & np.uint64(2**32 - 1)).astype(np.int64)
        kept = useful[word]
        text, term = np.repeat(text, kept.sum(1)), table[word][kept]
        _, first = np.unique(text << shift | term if wanted is not None else mix(term + mix(text)), return_index=True)
        return text[first].astype(np.int64), term[first]


@dataclass
class ToxicityModel:
    seen: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted hashes of the classifier's terms
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -4.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text."""
        text, term = _Terms.of(texts).present(self.seen)
        total = np.bincount(text, self.weights[term.astype(np.int64)], len(texts)) if len(text) else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        terms, texts = np.unique(_Terms.of(block.column("text")).present()[1], return_counts=True)
        for k in range(0, len(terms), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(terms[k:k + 50_000].view(np.int64)), pa.array(texts[k:k + 50_000])], names=["term", "n"])


def suggested_terms(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Terms whose texts are toxic more often than not, the most telling first, and the share of toxic texts among theirs.

    Every labelled text counts.  Terms of toxic texts are counted first; the others only for the most frequent of those.
    """
    toxic = labelled.where("toxic = 1").select("text").mapInArrow(_toxic_terms, "term long, n long")
    rows = toxic.groupBy("term").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "term").limit(_COUNTED).toPandas()
    rows = rows.assign(term=rows["term"].to_numpy(np.int64).view(np.uint64)).sort_values("term")
    terms, n_toxic = rows["term"].to_numpy(), rows["n"].to_numpy(np.float64)
    if not len(terms):
        return terms, n_toxic
    shared = labelled.sparkSession.sparkContext.broadcast(terms)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for block in blocks(batches):
            total += np.bincount(_Terms.of(block.column("text")).present(shared.value)[1].astype(np.int64), minlength=len(total))
        yield counter_rows(total)

    n_clean = summed(labelled.where("toxic = 0").select("text").mapInArrow(tally, COUNTS))
    n_clean = n_clean.astype(np.float64) if len(n_clean) else np.zeros(len(terms))
    sizes = dict(labelled.groupBy("toxic").count().collect())
    share = sizes[1] / (sizes[1] + sizes.get(0, 0))
    right = (n_toxic + 2 * share) / (n_toxic + n_clean + 2)  # as if two more texts had been seen, toxic as often as others
    order = np.argsort(-n_toxic * np.log(right / share), kind="stable")
    return terms[order[right[order] > 0.5]], right[order[right[order] > 0.5]]


@dataclass
class LabelModel:
    """What the votes say: how often each voter is right, and how much of its weight is its own.

    Voters are those of words, then silence, a label 0 and a label 1.
    """

    right: np.ndarray  # share of toxic texts among those where the voter votes
    own: np.ndarray
    share: float  # of toxic texts among all

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic, given its votes (rows of 0 and 1)."""
        base = np.log(self.share / (1 - self.share))
        says = np.clip(np.log(self.right / (1 - self.right)) - base, -8, 8)
        return 1 / (1 + np.exp(-np.clip(base + votes @ (says * self.own), -30, 30)))

    def learned(self, n: float, toxic: float, cast: np.ndarray, together: np.ndarray) -> LabelModel:
        """The model that fits best: ``cast`` are votes, ``together`` pairs of votes in toxic texts."""
        share = float(np.clip(toxic / max(n, 1), 1e-4, 0.5))
        true = together.diagonal()
        use = np.clip(true / max(toxic, 1e-9), 1e-9, 1 - 1e-9)
        spread = np.sqrt(use * (1 - use))
        alike = (together / max(toxic, 1e-9) - np.outer(use, use)) / np.outer(spread, spread)
        alike = np.clip(alike, 0, 1) ** 2
        alike[-3:] = alike[:, -3:] = 0  # silence and labels don't repeat what words say
        np.fill_diagonal(alike, 1)
        return LabelModel(np.clip((true + share) / (cast + 1), 1e-4, 1 - 1e-4), 1 / alike.sum(1), share)


def _votes(found: tuple[np.ndarray, np.ndarray], counts: np.ndarray, labels: np.ndarray, voters: int) -> np.ndarray:
    votes = np.zeros((len(counts), voters + 3), np.uint8)
    votes[found[0], found[1].astype(np.int64)] = 1
    votes[:, voters] = (counts >= _QUIET_WORDS) & ~votes.any(1)
    votes[:, voters + 1], votes[:, voters + 2] = labels == 0, labels == 1
    return votes


def fit_label_model(texts: DataFrame, voters: np.ndarray, right: np.ndarray, share: float) -> LabelModel:
    """Learns from the votes on all ``texts`` (text, toxic).  ``voters`` are sorted terms, ``right`` a first guess."""
    width = len(voters) + 3
    shared = texts.sparkSession.sparkContext.broadcast(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            terms = _Terms.of(block.column("text"))
            votes = _votes(terms.present(shared.value), terms.words.counts, block.column("toxic").to_numpy(), width - 3)
            kinds, n = np.unique(np.packbits(votes, axis=1), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([packed(kinds, np.arange(len(kinds) + 1)), pa.array(n)], names=["votes", "n"])

    # Texts with the same votes are one row; most clean ones are.
    kinds = stored(texts.mapInArrow(vote, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")), "votes")
    model = LabelModel(np.concatenate([right, [share / 10, share / 10, 0.9]]), np.ones(width), share)
    for _ in range(_ROUNDS):
        sent = texts.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2 + width + width * width)
            for batch in batches:
                votes = np.unpackbits(unpacked(batch.column("votes"), np.uint8).reshape(batch.num_rows, -1), axis=1)[:, :width].astype(np.float64)
                n = batch.column("n").to_numpy().astype(np.float64)
                toxic = n * sent.value.posterior(votes)
                total += np.concatenate([[n.sum(), toxic.sum()], n @ votes, ((votes * toxic[:, None]).T @ votes).ravel()])
            yield pa.RecordBatch.from_arrays([packed(total, np.array([0, len(total)]))], names=["sums"])

        parts = kinds.mapInArrow(expect, "sums binary").repartition(8).mapInArrow(_added, "sums binary").collect()
        total = sum(np.frombuffer(r[0], np.float64) for r in parts)
        model = model.learned(total[0], total[1], total[2:2 + width], total[2 + width:].reshape(width, width))
    return model


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.column("sums"):
            sums = np.frombuffer(row.as_buffer(), np.float64)
            total = sums.copy() if total is None else total + sums
    if total is not None:
        yield pa.RecordBatch.from_arrays([packed(total, np.array([0, len(total)]))], names=["sums"])


def fit_classifier(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 300, sparse: float = 2e-4,
                   smooth: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on ``features`` (rows of 0 and 1) and labels between 0 and 1.

    Gradient steps, scaled for each weight, with an elastic-net penalty.
    """
    features = features.astype(np.float32)
    weights = weights / weights.sum()
    share = float(np.clip(weights @ labels, 1e-4, 1 - 1e-4))
    theta, bias = np.zeros(features.shape[1]), np.log(share / (1 - share))
    squares, bias_squares = np.zeros_like(theta), 0.0
    for _ in range(rounds):
        miss = weights * (1 / (1 + np.exp(-np.clip(features @ theta.astype(np.float32) + bias, -30, 30))) - labels)
        step = features.T @ miss.astype(np.float32) + smooth * theta
        squares += step * step
        bias_squares += miss.sum() ** 2
        rate = 1 / (np.sqrt(squares) + 1e-8)
        theta -= rate * step
        theta = np.sign(theta) * np.maximum(np.abs(theta) - rate * sparse, 0)
        bias -= miss.sum() / (np.sqrt(bias_squares) + 1e-8)
    return theta, float(bias)


def with_labels(docs: DataFrame, labels: DataFrame, most: int = 200_000, id_column: str = "doc_id") -> DataFrame:
    """Adds ``toxic`` from a table of labels to documents; it is null for those without one.

    At most about ``most`` labels are used, picked by a hash of the id.  So they can be broadcast, and texts stay where they are.
    """
    labels = labels.where(F.col("toxic").isNotNull()).groupBy(id_column).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share * 1_000_000)
    return docs.join(F.broadcast(picked), id_column, "left")


def train_toxicity_model(texts: DataFrame, rows_per_label: int = 4000) -> ToxicityModel:
    """Learns from rows with ``text`` and ``toxic``, which is 1, 0 or null; rows without a label count as unlabelled.

    Voters come from all labelled texts, and the label model from the votes on all texts.  The classifier is fitted on about
    ``rows_per_label`` different texts of each posterior label, picked by a hash and weighted to stand for all.  Without a
    toxic text to learn from, every text gets the same low score.
    """
    label = F.col("toxic").cast("int")
    label = F.when(label.isin(0, 1), label).otherwise(_NO_LABEL)
    texts = texts.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), label.alias("toxic"))
    terms, right = suggested_terms(texts.where(F.col("toxic") != _NO_LABEL))
    if not len(terms):
        return ToxicityModel()
    order = np.argsort(terms[:VOTERS])
    voters, seen = terms[:VOTERS][order], np.sort(terms[:_SEEN])
    sizes = dict(texts.groupBy("toxic").count().collect())
    model = fit_label_model(texts, voters, right[:VOTERS][order], sizes[1] / (sizes[1] + sizes.get(0, 0) + 1))
    n = sum(sizes.values())
    rates = np.minimum(1, rows_per_label / np.maximum([n * (1 - model.share), n * model.share], 1))
    shared = texts.sparkSession.sparkContext.broadcast((model, voters, seen))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, voters, seen = shared.value
        for block in blocks(batches):
            found = _Terms.of(block.column("text"))
            votes = _votes(found.present(voters), found.words.counts, block.column("toxic").to_numpy(), len(voters))
            posterior = model.posterior(votes)
            rate = rates[0] * (1 - posterior) + rates[1] * posterior
            key = block.column("key").to_numpy()
            text, term = found.present(seen)
            cuts = np.searchsorted(text, np.arange(block.num_rows + 1))
            picked = pa.array((key % 1_000_000) < rate * 1_000_000)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(posterior), pa.array(1 / rate), packed(term.astype(np.uint16), cuts)],
                                             names=["key", "label", "weight", "terms"]).filter(picked)

    keyed = texts.withColumn("key", F.pmod(F.xxhash64("text"), F.lit(2**62)))
    rows = keyed.mapInArrow(sample, "key long, label double, weight double, terms binary").dropDuplicates(["key"]).toArrow().sort_by("key")
    features = np.zeros((rows.num_rows, len(seen)), bool)
    lengths = pc.binary_length(rows["terms"]).to_numpy() // 2
    features[np.repeat(np.arange(rows.num_rows), lengths), unpacked(rows["terms"], np.uint16)] = True
    weights, bias = fit_classifier(features, rows["label"].to_numpy(), rows["weight"].to_numpy())
    used = weights != 0
    return ToxicityModel(seen[used], weights[used], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """Adds ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 from ``least`` on and else 0.

    All columns stay; columns of those names are replaced.  Null and empty texts get the score of a text without any telling word.
    """
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = shared.value.scores(block.column("text"))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores), pa.array((scores >= least).astype(np.int32))],
                                             names=[*names, "score", "predicted"])

    return docs.mapInArrow(run, docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
