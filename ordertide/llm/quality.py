"""Document quality by co-training two classifiers on separate views.

One classifier sees which words and beginnings of words a text holds, the other
its metadata: source, language, size and layout. Both learn from labelled
documents. In each round every classifier judges all other documents, and its
confident judgements are counted for each feature of the other view; the other
classifier then learns how far to trust these counts. Labelled documents that
neither has seen calibrate the two views against each other, and the
combination scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import extended, on_workers, packed, small_batches, stored, table, unpacked
from ordertide.llm.word_hash import BYTE_HASHES, distinct, mixed, runs_at, word_hashes

WORD_BITS = 20
WORDS = 1 << WORD_BITS
BEGINNINGS = np.array([5, 6, 7, 8])  # bytes; inflected and compound words share them
TELLING = 10.0  # least chi-squared statistic between a word and the label
ROUNDS = 3
CONFIDENT = 0.97  # share of right judgements on held-out labels from which a score counts as confident
NAMES = 64  # hash buckets for each of source and language
BINS = 10

_WORDS_ONLY = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_KINDS = [np.array([f(chr(c)) if c < 128 else False for c in range(256)]) for f in
          (str.isupper, str.isdigit, lambda c: c == "\n", lambda c: c in "!?", lambda c: c in "#$%&*+<=>@\\^_`{|}~", lambda c: c in ".,;:")]


def _distinct_words(texts: list[str]) -> list[np.ndarray]:
    """Distinct hashes of each text's words and of their first few bytes."""
    plain = [t.lower().encode().translate(_WORDS_ONLY) for t in texts]
    found = []
    for text, words in zip(plain, word_hashes(plain)):
        data = np.frombuffer(b" " + text + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(data <= 32))  # before and at the end of each word, in turn
        which, word = np.nonzero(edges[1::2] - edges[::2] >= BEGINNINGS[:, None])
        beginnings = runs_at(BYTE_HASHES[data], edges[::2][word], BEGINNINGS[which] + 1) + BEGINNINGS[which].astype(np.uint64)
        found.append(distinct((mixed(np.concatenate([words, beginnings])) >> np.uint64(64 - WORD_BITS)).astype(np.int32)))
    return found


def _layout(texts: list[str]) -> np.ndarray:
    """Size, shares of kinds of characters, and how often words repeat, for each text."""
    out = np.zeros((len(texts), len(_KINDS) + 4))
    for row, text, words in zip(out, texts, word_hashes(texts)):
        data = np.frombuffer(text.encode(), np.uint8)
        if len(words):
            counts = np.bincount(data, minlength=256)
            again = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
            row[:] = [np.log1p(len(data)), len(data) / len(words), len(distinct(words)) / len(words) ** 0.9, again, *(counts[k].sum() / len(data) for k in _KINDS)]
    return out


def _names(values: list[str | None], shift: int) -> np.ndarray:
    hashed = [int(w[0] % np.uint64(NAMES)) if len(w) else 0 for w in word_hashes([(v or "").replace(" ", "_") for v in values])]
    return np.array(hashed, np.int64) + shift


@dataclass
class Rows:
    """Sparse rows of features that are present."""

    features: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[rows]
        at = np.repeat(starts[rows] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return Rows(self.features[at], counts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.features], dtype=np.float64)])
        ends = np.cumsum(self.counts)
        return total[ends] - total[ends - self.counts]


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: Rows, good: np.ndarray, size: int, penalty: float, hint: np.ndarray, steps: int = 120) -> np.ndarray:
    """Weights of a logistic regression, then that of each row's ``hint``, then its constant."""
    weights, mean, spread = np.zeros(size + 2), np.zeros(size + 2), np.zeros(size + 2)
    for step in range(1, steps + 1):
        error = _probability(rows.sums(weights) + weights[-2] * hint + weights[-1]) - good
        slope = np.bincount(rows.features, np.repeat(error, rows.counts), size + 2) / len(good) + penalty * weights
        slope[-2:] = (error * hint).mean() + penalty * weights[-2], error.mean()
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    return weights


def _both_views(words: Rows, metadata: Rows, word_weights: np.ndarray, metadata_weights: np.ndarray) -> np.ndarray:
    """Each view's score, the worse of the two, since either fault spoils a document, and a constant."""
    a, b = (np.clip(rows.sums(w) + w[-1], -12, 12) for rows, w in ((words, word_weights), (metadata, metadata_weights)))
    return np.column_stack([a, b, np.minimum(a, b), np.ones(len(a))])


def depends(n: np.ndarray, bad: np.ndarray, total: float, total_bad: float) -> np.ndarray:
    """Which features, in ``n`` of ``total`` rows and ``bad`` of the bad ones, are in five or more and depend on the label."""
    share = total_bad / total
    spread = n * share * (1 - share) * (1 - n / total)
    return (n >= 5) & ((bad - n * share) ** 2 >= TELLING * np.maximum(spread, 1e-9))


def telling(rows: Rows, known: np.ndarray, good: np.ndarray, size: int) -> np.ndarray:
    """Which features tell the label of the ``known`` rows; counted a few rows at a time."""
    n, bad = np.zeros(size), np.zeros(size)
    for part in np.array_split(np.arange(len(known)), len(known) // 500 + 1):
        own = rows.take(known[part])
        n += np.bincount(own.features, minlength=size)
        bad += np.bincount(own.features, np.repeat(1 - good[part], own.counts), size)
    return depends(n, bad, len(good), len(good) - good.sum())


def confident_from(scores: np.ndarray, right: np.ndarray) -> float:
    """The least score from which ``CONFIDENT`` of the checked judgements, and 20 at least, are right."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(right[order])
    enough = np.flatnonzero((hits >= 20) & (hits >= CONFIDENT * np.arange(1, len(hits) + 1)))
    return float(scores[order[enough[-1]]]) if len(enough) else np.inf


@dataclass
class QualityModel:
    """Both views' weights, the layout's bin edges, and how the views' scores combine."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(WORDS + 1))
    metadata: np.ndarray = field(default_factory=lambda: np.zeros(1))
    edges: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    combine: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, 1.0]))

    def score(self, words: Rows, metadata: Rows) -> np.ndarray:
        return _probability(_both_views(words, metadata, self.words, self.metadata) @ self.combine)


def _metadata_rows(sources: list, langs: list, layout: np.ndarray, edges: np.ndarray) -> Rows:
    bins = np.stack([np.searchsorted(e, column) + 2 * NAMES + i * BINS for i, (e, column) in enumerate(zip(edges, layout.T))], 1)
    every = np.concatenate([_names(sources, 0)[:, None], _names(langs, NAMES)[:, None], bins], 1)
    return Rows(every.ravel(), np.full(len(every), every.shape[1]))


def _word_rows(words: list[np.ndarray]) -> Rows:
    return Rows(np.concatenate([np.zeros(0, np.int32), *words]), np.array([len(w) for w in words], np.int64))


def _gaps(rows: Rows) -> pa.Array:
    """Each row's ascending features as the steps between them, which compress well."""
    steps = np.diff(rows.features, prepend=0).astype("<i4")
    starts = np.cumsum(rows.counts) - rows.counts
    first = starts[rows.counts > 0]
    steps[first] = rows.features[first]
    return pa.array([steps[a:a + n].tobytes() for a, n in zip(starts, rows.counts)], pa.binary())


def _from_gaps(column: pa.Array) -> Rows:
    data = column.to_pylist()
    counts = np.array([len(d) // 4 for d in data], np.int64)
    total = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(data), "<i4"), dtype=np.int64)])
    return Rows(total[1:] - np.repeat(total[np.cumsum(counts) - counts], counts), counts)


def unlabelled_features(documents: DataFrame, labelled: DataFrame, edges: np.ndarray) -> DataFrame:
    """The features in both views of every document that has words and is not among the few ``labelled`` ones."""
    def describe(batches):
        for batch in small_batches(batches, most=8 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if texts:
                metadata = _metadata_rows(batch.column("source").to_pylist(), batch.column("lang").to_pylist(), _layout(texts), edges)
                yield pa.RecordBatch.from_arrays([_gaps(_word_rows(_distinct_words(texts))), _gaps(metadata)], ["words", "metadata"])

    others = documents.join(F.broadcast(labelled.select("doc_id")), "doc_id", "left_anti").select("text", "source", "lang")
    return others.mapInArrow(describe, "words binary, metadata binary").where(F.length("words") > 0)


def judged_features(features: DataFrame, weights: list[np.ndarray], sure: list[tuple[float, float]], sizes: tuple[int, int]) -> list[np.ndarray]:
    """For each view, how the other view's confident judgements speak for or against each of its features.

    ``sure`` holds per view the least score of a confident good and bad
    judgement. A feature's value is the logarithm of how much more often good
    documents have it than bad ones, 0 where that does not depend on the
    judgement or where all judgements are alike. All documents are counted.
    """
    shared = features.sparkSession.sparkContext.broadcast((weights, sure))
    every = sizes[0] + sizes[1]  # the numbers behind all features count the judged documents

    def count(batches):
        weights, sure = shared.value
        totals = np.zeros((2, every + 2), np.int64)
        for batch in batches:
            views = [_from_gaps(batch.column(c)) for c in ("words", "metadata")]
            for i, shift in ((0, 0), (1, sizes[0])):
                score = views[1 - i].sums(weights[1 - i]) + weights[1 - i][-1]
                for total, judged in zip(totals, (score >= sure[1 - i][0], -score >= sure[1 - i][1])):
                    total[shift:shift + sizes[i]] += np.bincount(views[i].take(np.flatnonzero(judged)).features, minlength=sizes[i])
                    total[every + i] += judged.sum()
        at = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[0, at]), pa.array(totals[1, at])], ["feature", "good", "bad"])

    counted = features.mapInArrow(count, "feature long, good long, bad long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    found = counted.where((F.col("good") + F.col("bad") >= 5) | (F.col("feature") >= every)).toArrow()
    good, bad = np.zeros(every + 2), np.zeros(every + 2)
    at = found["feature"].to_numpy()
    good[at], bad[at] = found["good"].to_numpy(), found["bad"].to_numpy()
    hints = []
    for i, part in enumerate((slice(0, sizes[0]), slice(sizes[0], every))):
        all_good, all_bad = good[every + i], bad[every + i]
        hint = np.zeros(sizes[i] + 1)
        if all_good and all_bad:
            value = np.log((good[part] + 1) / (all_good + 2)) - np.log((bad[part] + 1) / (all_bad + 2))
            hint[:-1] = np.where(depends(good[part] + bad[part], bad[part], all_good + all_bad, all_bad), value, 0)
        hints.append(hint)
    return hints


def fit_view(rows: Rows, kept: np.ndarray, hint: np.ndarray, known: np.ndarray, good: np.ndarray) -> np.ndarray:
    """A view's weights, the last one its constant: own ones for the features ``kept``, and for all a share of their ``hint``."""
    own = rows.take(known)
    hints = own.sums(hint)
    hints /= (scale := hints.std() or 1.0)
    present = np.flatnonzero(kept[own.features])
    counts = np.diff(np.searchsorted(present, np.concatenate([[0], np.cumsum(own.counts)])))
    fitted = fit_logistic(Rows((np.cumsum(kept) - 1)[own.features[present]], counts), good, int(kept.sum()), 1e-3, hints)
    weights = hint * (fitted[-2] / scale)
    weights[np.append(np.flatnonzero(kept), len(kept))] += np.delete(fitted, -2)
    return weights


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = 8000) -> QualityModel:
    """Fit on up to ``most`` labelled documents, chosen by a hash of their ids, and on all others as unlabelled ones.

    A document is good where ``quality`` is 1 and ``toxic`` 0, bad where either
    says so, and otherwise unlabelled. Without labels of both kinds the model
    accepts everything.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    on_workers(documents.sparkSession)
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0).when((F.col("quality") == 1) & (F.col("toxic") == 0), 1)
    known = labels.select(F.col("doc_id").cast("long"), good.alias("good")).where("doc_id is not null and good is not null")
    known = known.groupBy("doc_id").agg(F.min("good").alias("good"))
    chosen = known.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(most)

    def describe(batches):
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "good", "source", "lang")), pa.array(_distinct_words(texts), pa.list_(pa.int32())),
                                              pa.array(_layout(texts).tolist(), pa.list_(pa.float64()))], ["doc_id", "good", "source", "lang", "words", "layout"])

    rows = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "source", "lang", "text")
    sample = rows.mapInArrow(describe, "doc_id long, good int, source string, lang string, words array<int>, layout array<double>").toArrow().sort_by("doc_id")
    label = sample["good"].to_numpy().astype(float)
    if not {0.0, 1.0} <= set(label):
        return QualityModel()
    layout = np.array(sample["layout"].to_pylist())
    edges = np.quantile(layout, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    metadata = _metadata_rows(sample["source"].to_pylist(), sample["lang"].to_pylist(), layout, edges)
    held = mixed(sample["doc_id"].to_numpy().view(np.uint64)) % np.uint64(4) == 0
    known, unseen = np.flatnonzero(~held), np.flatnonzero(held)
    lists = sample["words"].combine_chunks()
    views = (Rows(lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)), metadata)
    del sample, lists
    pa.default_memory_pool().release_unused()  # the driver keeps no second copy of the sample

    sizes = (WORDS, 2 * NAMES + len(edges) * BINS)
    kept = (telling(views[0], known, label[known], WORDS), np.ones(sizes[1], bool))
    hints, features = [np.zeros(size + 1) for size in sizes], None
    for round_ in range(ROUNDS + 1):
        weights = [fit_view(*view, known, label[known]) for view in zip(views, kept, hints)]
        checked = [view.take(unseen).sums(w) + w[-1] for view, w in zip(views, weights)]
        sure = [(confident_from(c, label[unseen] == 1), confident_from(-c, label[unseen] == 0)) for c in checked]
        if round_ == ROUNDS or np.isinf(sure).all():
            break
        if features is None:
            features = stored(unlabelled_features(documents, chosen, edges), "quality-features")
        hints = judged_features(features, weights, sure, sizes)
    if len(set(label[unseen])) < 2:
        unseen = np.arange(len(label))
    x = _both_views(*(view.take(unseen) for view in views), *weights)
    combine = np.array([0.5, 0.5, 0.5, 0.0])
    for _ in range(50):  # Newton's steps for the numbers that combine the views
        p = _probability(x @ combine)
        slope, bend = x.T @ (p - label[unseen]) + 0.1 * combine, (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        combine = combine - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return QualityModel(*weights, edges, combine)


def score_quality(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``accepted``, a score of ``least`` or more, to every row.

    Texts are read whole; null ones count as empty, and a text without words is
    rejected unless the model has learned nothing. Repeated rows are each
    scored; input columns named like a result column are replaced.
    """
    on_workers(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("quality_score", "accepted")

    def score(batches):
        model = shared.value
        for batch in small_batches(batches, most=8 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = np.full(len(texts), float(_probability(model.combine[-1])))
            if len(model.edges) and texts:
                words = _distinct_words(texts)
                found = model.score(_word_rows(words), _metadata_rows(batch.column("source").to_pylist(), batch.column("lang").to_pylist(), _layout(texts), model.edges))
                found = np.where([len(w) > 0 for w in words], np.clip(found, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(found >= least)], [*batch.schema.names, "quality_score", "accepted"])

    return rows.mapInArrow(score, extended(rows.schema, "quality_score double, accepted boolean"))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that a model fitted on ``labels`` accepts, with all columns as they came.

    Null, empty and wordless texts are rejected once there are labels of both kinds.
    """
    own = ("doc_id", "text", "source", "lang")
    scored = score_quality(packed(documents, *own), fit_quality(documents, labels))
    return unpacked(scored.where("accepted"), documents, *own)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it is accepted."""
    documents = table(spark, data_dir, "documents")
    model = fit_quality(documents, table(spark, data_dir, "labels"))
    scored = score_quality(documents.select("doc_id", "text", "source", "lang"), model)
    return scored.select("doc_id", F.col("quality_score").alias("score"), F.col("accepted").alias("kept"))
