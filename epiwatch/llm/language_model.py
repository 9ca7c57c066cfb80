"""Texts scored by a class-based bigram model.

The probability of a token is that of its class after the class of the token
before, times its own share of its class. Every word but the rarest is assigned
to a class by exchange clustering, which moves words to the class that most
raises the likelihood of the corpus: first the most frequent words, one at a
time, then all of them in parallel sweeps. Words too rare to tell belong to open
classes given by their form. Counts cover every training text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.words import WHITE_SPACE, WordReader, Words, blocks, most_frequent
from epiwatch.session import ensure_checkpoint_dir

#: The token that ends every text, and starts the next in the class model.
END = 1
OPEN_CLASSES = 12


def _tokens(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, open class and text of all tokens in order, each text's end included."""
    length = w.ends - w.starts
    last = w.data[w.ends - 1] if len(w.ends) else w.data[:0]
    mark = np.where(last < 48, 1, np.where(last >= 128, 2, 0))
    form = mark * 4 + np.clip((length - 1) // 4, 0, 3)
    texts = len(w.bounds) - 1
    at = w.word_bounds[1:]
    return (
        np.insert(w.hashes.astype(np.int64), at, END),
        np.insert(form, at, 0),
        np.insert(w.text, at, np.arange(texts)),
    )


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values among sorted keys, or -1."""
    if len(keys) == 0:
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _pack(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the values, or rows of values, between consecutive cuts."""
    step = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    buffers = [None, pa.py_buffer(step * cuts.astype(np.int64)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).cast(pa.binary())


def _unpack(column: pa.Array, kind: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column in order, and how many each row holds."""
    if len(column) == 0:
        return np.empty(0, kind), np.empty(0, np.int64)
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(kind)
    return values, np.diff(bounds) // values.itemsize


def token_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its 64-bit value), ``form`` and count ``c`` of every distinct token."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE)
        for block in blocks(batches, size=4 << 20):
            value, form, _ = _tokens(reader.read(block["text"]))
            word, first, n = np.unique(value, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(form[first].astype(np.int8)), pa.array(n)], ["word", "form", "n"])

    return docs.select("text").mapInArrow(run, "word long, form byte, n long").groupBy("word", "form").agg(F.sum("n").alias("c"))


def number_tokens(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """The tokens of each text as 32-bit numbers: places in ``words``, then the open classes."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE)
        for block in blocks(batches, size=4 << 20):
            value, form, text = _tokens(reader.read(block["text"]))
            at = _find(shared.value, value)
            state = np.where(at >= 0, at, len(shared.value) + form).astype(np.int32)
            cuts = np.searchsorted(text, np.arange(block.num_rows + 1))
            yield pa.RecordBatch.from_arrays([_pack(state, cuts)], ["states"])

    return docs.select("text").mapInArrow(run, "states binary")


def _neighbours(batches: Iterable[pa.RecordBatch], end: int, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of neighbouring tokens, at most ``size`` pairs at a time; each text follows an ``end``."""
    for batch in batches:
        state, _ = _unpack(batch["states"], np.int32)
        for at in range(0, len(state), size):
            right = state[at : at + size]
            yield np.concatenate([[state[at - 1] if at else end], right[:-1]]), right


def pair_counts(numbered: DataFrame, groups: np.ndarray, end: int) -> DataFrame:
    """How often a token of one group follows one of another; ``groups`` holds that of each number."""
    shared = numbered.sparkSession.sparkContext.broadcast(groups)
    size = int(groups.max()) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, total = shared.value, np.zeros(size * size, np.int64)
        for left, right in _neighbours(batches, end):
            total += np.bincount(group[left] * size + group[right], minlength=size * size)
        pair = np.flatnonzero(total)
        for at in range(0, len(pair), 1 << 19):
            part = pair[at : at + (1 << 19)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["pair", "n"])

    return numbered.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def class_grid(numbered: DataFrame, member: np.ndarray, end: int, total: int) -> np.ndarray:
    """Counts of each class after another."""
    pairs = pair_counts(numbered, member, end).toArrow()  # at most a row per pair of classes
    left, right = np.divmod(pairs["pair"].to_numpy(), int(member.max()) + 1)
    return np.bincount(left * total + right, pairs["n"].to_numpy(), total * total).reshape(total, total)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def likelihood(grid: np.ndarray) -> float:
    """The part of the corpus's log likelihood that depends on the classes."""
    return float(_xlogx(grid).sum() - _xlogx(grid.sum(0)).sum() - _xlogx(grid.sum(1)).sum())


def best_classes(row: np.ndarray, code: np.ndarray, n: np.ndarray, grid: np.ndarray, classes: int) -> np.ndarray:
    """The class below ``classes`` under which each word's neighbours are most likely.

    A count ``n`` belongs to the word at ``row``; its ``code`` is the class of
    the next token, the number of classes plus that of the token before, or
    twice that number for the word itself. The class probabilities are those
    before any move: were each word to count the gain of its own move alone,
    all would run to the same small class.
    """
    total = len(grid)
    rows, columns = grid.sum(1), grid.sum(0)
    smooth = np.log(grid + np.outer(rows, columns) / max(rows.sum(), 1) + 1e-9)
    after, before = smooth - np.log(rows + 1e-9)[:, None], smooth - np.log(columns + 1e-9)
    k = np.arange(classes)
    own = smooth[k, k] - np.log(rows[k] + 1e-9) - np.log(columns[k] + 1e-9)
    weights = np.concatenate([after[:classes].T, before[:, :classes], own[None]])
    weights[:, rows[k] + columns[k] == 0] = -1e9  # no word has such a class
    words = int(row.max(initial=-1)) + 1
    table = np.bincount(row * (2 * total + 1) + code, n, words * (2 * total + 1)).reshape(words, -1)
    return (table @ weights).argmax(1)


def small_numbers(total: int) -> np.dtype:
    """The smallest type for the codes of neighbours of ``total`` classes."""
    return np.min_scalar_type(2 * total)


def word_neighbours(numbered: DataFrame, member: np.ndarray, free: np.ndarray, total: int, end: int) -> DataFrame:
    """How often each ``free`` word has neighbours of each of the ``total`` classes.

    A row holds all that a long stretch of text tells of one ``word``: in
    ``near``, the code of each class (see ``best_classes``) and its count by
    turns, as ``small_numbers``. That takes far less space than a row per code.
    """
    shared = numbered.sparkSession.sparkContext.broadcast((member, free))
    width, kind = 2 * total + 1, small_numbers(total)
    most = np.iinfo(kind).max

    def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, moves = shared.value
        keys, counts = [], []

        def flush() -> pa.RecordBatch:
            key, n = merged(keys, counts)
            times = (n - 1) // most + 1  # a count too large for one entry takes several
            part = np.full(times.sum(), most)
            part[np.cumsum(times) - 1] = n - (times - 1) * most
            word, code = np.divmod(np.repeat(key, times), width)
            words, first = np.unique(word, return_index=True)
            near = np.column_stack([code, part]).astype(kind)
            return pa.RecordBatch.from_arrays([pa.array(words.astype(np.int32)), _pack(near, np.append(first, len(near)))], ["word", "near"])

        for left, right in _neighbours(batches, end):
            same = left == right
            out, into = moves[left], moves[right] & ~same
            key = np.concatenate([
                left[out].astype(np.int64) * width + np.where(same, 2 * total, group[right])[out],
                right[into].astype(np.int64) * width + total + group[left[into]],
            ])
            key, n = np.unique(key, return_counts=True)
            keys.append(key)
            counts.append(n)
            if sum(map(len, keys)) > 3 << 20:
                yield flush()
                keys, counts = [], []
        if keys:
            yield flush()

    return numbered.mapInArrow(run, "word int, near binary")


def exchange_sweep(numbered: DataFrame, member: np.ndarray, free: np.ndarray, grid: np.ndarray, classes: int, end: int) -> np.ndarray:
    """Classes after every ``free`` word has moved to its best one, all at the same time."""
    shared, small = numbered.sparkSession.sparkContext.broadcast(grid), small_numbers(len(grid))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = shared.value

        def moved(word: np.ndarray, code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            words, row = np.unique(word, return_inverse=True)
            best = best_classes(row, code.astype(np.int64), n, cells, classes)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(best.astype(np.int32))], ["word", "class"])

        rest = [np.empty(0, kind) for kind in (np.int32, small, small)]
        for batch in batches:
            near, length = _unpack(batch["near"], small)
            found = np.repeat(batch["word"].to_numpy(), length // 2), near[::2], near[1::2]
            rest = [np.concatenate(pair) for pair in zip(rest, found, strict=True)]
            if len(rest[0]) >= 1 << 15 and (cut := int(np.searchsorted(rest[0], rest[0][-1]))):  # the last word may go on
                yield moved(*(x[:cut] for x in rest))
                rest = [x[cut:] for x in rest]
        if len(rest[0]):
            yield moved(*rest)

    near = word_neighbours(numbered, member, free, len(grid), end).repartition("word").sortWithinPartitions("word")
    moves = near.mapInArrow(choose, "word int, class int").toArrow()
    after = member.copy()
    after[moves["word"].to_numpy()] = moves["class"].to_numpy()
    return after


def exchange_clusters(left: np.ndarray, right: np.ndarray, n: np.ndarray, fixed: np.ndarray, classes: int, sweeps: int = 3) -> np.ndarray:
    """Assign states to classes so that the class bigrams of the pairs are most likely.

    ``fixed`` holds a state's class, or -1 where the exchange may choose one
    below ``classes``. Sweeps end early when no state moves.
    """
    states, total = len(fixed), max(classes, int(fixed.max(initial=-1)) + 1)
    weight = np.bincount(left, n, states) + np.bincount(right, n, states)
    free = np.flatnonzero(fixed < 0)
    free = free[np.argsort(-weight[free], kind="stable")]
    member = fixed.copy()
    member[free] = np.arange(len(free)) % classes
    grid = np.bincount(member[left] * total + member[right], n, total * total).reshape(total, total)
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    left_at, right_at = np.searchsorted(left[by_left], np.arange(states + 1)), np.searchsorted(right[by_right], np.arange(states + 1))
    for _ in range(sweeps):
        moved = 0
        for w in free:
            out, into = by_left[left_at[w] : left_at[w + 1]], by_right[right_at[w] : right_at[w + 1]]
            own = n[out][right[out] == w].sum()
            after = np.bincount(member[right[out]][right[out] != w], n[out][right[out] != w], total)
            before = np.bincount(member[left[into]][left[into] != w], n[into][left[into] != w], total)
            old = member[w]
            grid[old] -= after
            grid[:, old] -= before
            grid[old, old] -= own
            rows, columns = grid.sum(1), grid.sum(0)
            k = np.arange(classes)
            # With w in class k, row k gains ``after``, column k gains ``before``, their crossing both and ``own``.
            gain = (_xlogx(grid[:classes] + after) - _xlogx(grid[:classes])).sum(1) + (_xlogx(grid[:, :classes] + before[:, None]) - _xlogx(grid[:, :classes])).sum(0)
            cross = grid[k, k]
            gain += _xlogx(cross + after[k] + before[k] + own) - _xlogx(cross + after[k]) - _xlogx(cross + before[k]) + _xlogx(cross)
            gain -= _xlogx(rows[k] + after.sum() + own) - _xlogx(rows[k]) + _xlogx(columns[k] + before.sum() + own) - _xlogx(columns[k])
            best = int(np.argmax(gain))
            if gain[best] <= gain[old] + 1e-9:
                best = old
            moved += best != old
            member[w] = best
            grid[best] += after
            grid[:, best] += before
            grid[best, best] += own
        if not moved:
            break
    return member


@dataclass
class ClassModel:
    words: np.ndarray  # sorted values of the frequent words
    counts: np.ndarray
    state: np.ndarray  # class of each, or -1: the open class of its form
    transitions: np.ndarray  # log10 probability of a class after another
    totals: np.ndarray  # tokens of each class, and room for unseen words in the open ones
    tokens: int
    distinct: int


def fit_classes(
    counts: DataFrame, docs: DataFrame, classes: int = 48, clustered: int = 3000, frequent: int = 1 << 18, least: int = 5, sweeps: int = 3
) -> ClassModel:
    """Fit the model to the token counts and the neighbouring tokens of all ``docs``.

    Every word that occurs ``least`` times gets its class by exchange, and so do
    the ``clustered`` most frequent ones, whose classes the others start from.
    The counts of these and of ``frequent`` words travel with the model, while
    those of all others stay in ``counts``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    common = counts.where(F.col("c") >= least)
    sums = counts.agg(F.sum("c"), F.count("c"), F.count_if(F.col("c") >= least)).first()
    top = (common if sums[2] > frequent else most_frequent(counts, "c", frequent)).toArrow().to_pandas()
    top = top.sort_values(["c", "word", "form"], ascending=[False, True, True]).drop_duplicates("word")  # were two words to share a value
    value = top["word"].to_numpy(np.int64)
    inner = np.union1d(value[: max(clustered, int((top["c"] >= least).sum()))], [END])
    end, total = int(np.searchsorted(inner, END)), classes + OPEN_CLASSES + 1
    numbered = number_tokens(docs, inner).checkpoint()

    # The most frequent words first; until then the others count by their form.
    form = np.zeros(len(inner), np.int64)
    at = _find(inner, value)
    form[at[at >= 0]] = top["form"].to_numpy(np.int64)[at >= 0]
    seeds = np.union1d(at[:clustered][at[:clustered] >= 0], [end])
    group = len(seeds) + np.concatenate([form, np.arange(OPEN_CLASSES)])
    group[seeds] = np.arange(len(seeds))
    pairs = pair_counts(numbered, group, end).toArrow()  # at most (clustered + open classes) squared rows
    left, right = np.divmod(pairs["pair"].to_numpy(), int(group.max()) + 1)
    fixed = np.full(len(seeds) + OPEN_CLASSES, -1)
    fixed[len(seeds) :] = classes + np.arange(OPEN_CLASSES)
    fixed[np.searchsorted(seeds, end)] = total - 1
    member = exchange_clusters(left, right, pairs["n"].to_numpy().astype(float), fixed, classes)[group]

    grid = class_grid(numbered, member, end, total)
    free = np.arange(len(member)) < len(inner)
    free[end] = False
    if len(inner) > len(seeds):
        for sweep in range(sweeps):
            moved = exchange_sweep(numbered, member, free, grid, classes, end)
            after = class_grid(numbered, moved, end, total)
            if sweep and likelihood(after) <= likelihood(grid):  # the first sweep gives every word a class
                break
            member, grid = moved, after
    share = (grid.sum(0) + 1) / (grid.sum() + total)
    prior = 20.0
    transitions = np.log10((grid + prior * share) / (grid.sum(1, keepdims=True) + prior))

    order = np.argsort(value)
    words, amount = value[order], top["c"].to_numpy(np.int64)[order]
    at = _find(inner, words)
    state = np.where(at >= 0, member[np.maximum(at, 0)], -1)
    totals = grid.sum(0)
    if END not in words:  # no training text at all
        totals[classes + OPEN_CLASSES] = 1
    spread = {r.form: r.n for r in counts.groupBy("form").agg(F.count("c").alias("n")).collect()}  # a row per form
    inside = np.bincount(top["form"].to_numpy(np.int64)[np.isin(top["word"], inner)], minlength=OPEN_CLASSES)
    for form in range(OPEN_CLASSES):  # each of its own words, and one for all unseen, gets one more
        totals[classes + form] += spread.get(form, 0) - inside[form] + 1
    return ClassModel(words, amount, state, transitions, np.maximum(totals, 1), int(sums[0] or 0), int(sums[1]))


def score_texts(docs: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """Every whole text's log10 probability under single words and under the class model.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    and ``score`` to ``doc_id``; a NULL or empty text holds its end alone, and
    repeated rows each get their own result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    shared = spark.sparkContext.broadcast(model)
    names = ["n_tokens", "n_known", "log_counts", "rest"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, m = WordReader(WHITE_SPACE), shared.value
        classes = len(m.totals) - OPEN_CLASSES - 1
        log_counts, log_totals = np.log10(m.counts + 1.0), np.log10(m.totals)
        closed = np.log10(np.maximum(m.counts, 1))
        for block in blocks(batches):
            value, form, text = _tokens(reader.read(block["text"]))
            texts = block.num_rows
            at = _find(m.words, value)
            known = at >= 0
            state = np.where(known & (len(m.words) > 0), m.state[at] if len(m.words) else -1, -1)
            own = np.where(state >= 0, closed[at] if len(m.words) else 0.0, np.where(known, log_counts[at] if len(m.words) else 0.0, 0.0))
            state = np.where(value == END, classes + OPEN_CLASSES, np.where(state >= 0, state, classes + form))
            before = np.concatenate([[classes + OPEN_CLASSES], state[:-1]])
            rest = np.bincount(text, m.transitions[before, state] + own - log_totals[state], texts)
            sums = np.bincount(text, np.where(known, log_counts[at] if len(m.words) else 0.0, 0.0), texts)
            rare, owner = value[~known & (value != END)], text[~known & (value != END)]
            cuts = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"], pa.array(np.bincount(text, minlength=texts)), pa.array(np.bincount(text, known, texts).astype(np.int64)),
                    pa.array(sums), pa.array(rest), pa.ListArray.from_arrays(pa.array(cuts), pa.array(rare)),
                ],
                ["doc_id", *names, "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, log_counts double, rest double, rare array<long>"
    )
    # Stored once: both sides below then see the same row numbers.
    found = found.checkpoint().withColumn("row", F.monotonically_increasing_id())
    known = (
        found.select("row", F.explode("rare").alias("word")).groupBy("word", "row").agg(F.count("*").alias("n"))
        .join(counts.select("word", "c"), "word")
        .groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("logs"))
    )
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return found.join(known, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        (F.col("log_counts") + logs - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))).alias("base_score"),
        (F.col("rest") + logs).alias("score"),
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document; a seventh of them never serves for training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ensure_checkpoint_dir(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    training = docs.where(~held_out)
    counts = token_counts(training).checkpoint()
    model = fit_classes(counts, training)
    return score_texts(docs, counts, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).alias("train_tokens"), "base_score", "score"
    )
