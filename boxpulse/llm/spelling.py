"""Spelling variants of a corpus's words, by composing finite-state machines.

The vocabulary is a minimised acceptor.  Composed with a transducer that changes one letter, and with the acceptor again,
it accepts exactly the pairs of words one letter apart.  The composition is cut by initial state: a single edit leaves one
half of a word as it is, so words that share a half are enumerated from the state behind it, whatever the rest of the
vocabulary holds.  A half that very many words share is cut again, so no task holds an unbounded group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.storage import stored
from boxpulse.llm.words import mix

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Most words that are composed from one initial state, and letters of the words that one task composes.
GROUP_WORDS = 20_000
BUCKET_LETTERS = 1_000_000


def vocabulary(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: how often each word of ``docs(text)`` occurs, A-Z in lower case.

    Words are maximal runs of Latin letters up to U+00FF, of ``least_letters`` or more.  NULL and empty texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words(word, n)``.

    Two words are near if one inserted, deleted or replaced letter turns one into the other; ``n_near`` counts a word's
    near words.  Its ``form`` is the most frequent of them (ties: the first in code-point order) if that one is at least
    ``ratio`` times as frequent, with ``form_n`` occurrences; else NULL.  ``root`` is the last word that forms lead to.

    Rows without a word are left out, and rows that repeat a word are added up.
    """
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    best = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    found = stored(best.select("word", F.when(frequent, F.col("best.near")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(frequent, F.col("form_n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the words that have a form; each round doubles the way that has been followed."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


# -- initial states -----------------------------------------------------------------------------

def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every pair of near words of ``words(word, n)``, once in either direction."""
    # Words of `size` letters meet each other and the words with one letter more.
    length = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    half = F.floor(F.col("size") / 2).cast("int")
    starts = _from_state(rows, [(F.lit(0), half), (half, F.col("size"))])
    while not (large := _large(starts)).isEmpty():
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        cut = starts.join(large, "state", "left_semi")
        starts = stored(starts.join(large, "state", "left_anti").unionByName(
            _from_state(cut, [(F.col("low"), middle), (middle, F.col("high"))])))
    letters = words.agg(F.sum(4 * length)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("state"), F.lit(letters // BUCKET_LETTERS + 1)).alias("bucket")
    return starts.select("word", "n", "state", "rest", (length == F.col("size")).alias("short"),
                         (F.col("high") == F.col("size")).alias("open"), bucket) \
        .groupBy("bucket").applyInArrow(_composed, "word string, near string, near_n bigint")


def _from_state(rows: DataFrame, windows: list[tuple[Column, Column]]) -> DataFrame:
    """``rows(word, n, size)`` for each window of letters that holds the edit: what lies around it names the state.

    A window from ``low`` to ``high`` counts the letters of the shorter word.  ``rest`` holds the letters within.
    """
    window = F.explode(F.array(*[F.struct(low.alias("low"), high.alias("high")) for low, high in windows]))
    rows = rows.select("word", "n", "size", window.alias("window")).select("word", "n", "size", "window.*")
    end = F.char_length("word") - F.col("size") + F.col("high")
    return rows.where("low < high").select(
        "*", F.xxhash64("size", "low", "high", F.substring("word", F.lit(1), F.col("low")),
                        F.substring("word", end + 1, F.char_length("word"))).alias("state"),
        F.substring("word", F.col("low") + 1, end - F.col("low")).alias("rest"))


def _large(starts: DataFrame) -> DataFrame:
    """States with too many words; words that differ in a single place are as few as there are letters."""
    sizes = starts.where("high - low > 1").groupBy("state").agg(F.count("*").alias("words"))
    return stored(sizes.where(F.col("words") > GROUP_WORDS).select("state"))


# -- composition --------------------------------------------------------------------------------

class Acceptor:
    """The minimised acceptor of sorted letter sequences, each behind the initial state that ``start`` names.

    A node is a way from an initial state; nodes with the same continuations are one state.  Every arc knows how many
    sequences sort before those it leads to, so a way through the acceptor ends at the number of its sequence.
    """

    def __init__(self, start: np.ndarray, letters: np.ndarray, lengths: np.ndarray):
        first = np.concatenate(([0], np.cumsum(lengths + 1)))
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        place = np.arange(first[-1]) - first[owner]
        at_end = place == lengths[owner]
        letter = np.zeros(first[-1], dtype=np.int64)
        letter[~at_end] = letters
        # Each letter weighs a power of an odd number, so codes of beginnings and endings are differences of sums.
        base = 0xD1342543DE82EF95
        powers, inverses = (np.multiply.accumulate(np.concatenate(
            ([np.uint64(1)], np.full(int(lengths.max()), b, dtype=np.uint64)))) for b in (base, pow(base, -1, 1 << 64)))
        weight = np.where(at_end, np.uint64(0), mix(letter.astype(np.uint64) + np.uint64(1)) * powers[place])
        total = np.concatenate(([np.uint64(0)], np.cumsum(weight, dtype=np.uint64)))
        before = total[:-1] - total[first[owner]]
        after = (total[first[owner + 1]] - total[:-1]) * inverses[place]

        _, slot, node = np.unique(mix(mix(start)[owner] + before), return_index=True, return_inverse=True)
        ahead = np.zeros(len(slot), dtype=np.uint64)
        np.add.at(ahead, node, mix(after + np.uint64(1)))
        _, sample, state = np.unique(ahead, return_index=True, return_inverse=True)
        self.state, self.first, self.final = state, owner[slot], at_end[slot]
        self.words = np.bincount(node)[sample]
        self.state_final = self.final[sample]

        child = np.flatnonzero(place[slot] > 0)
        parent = node[slot[child] - 1]
        order = np.lexsort((letter[slot[child] - 1], parent))
        self.child, self.parent = child[order], parent[order]
        self.letter = letter[slot[self.child] - 1]
        own = sample[state[self.parent]] == self.parent
        source, target = state[self.parent[own]], self.child[own]
        key = source << 21 | self.letter[own]
        order = np.argsort(key)
        self.key, self.target = key[order], state[target[order]]
        self.skipped = (self.first[target] - self.first[self.parent[own]])[order]
        self.arcs = np.searchsorted(self.key, np.arange(len(sample) + 1) << 21)

    def leave(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs out of each of ``states``: the number of the state in the list, and the arc."""
        return spans(self.arcs[states], self.arcs[states + 1])

    def follow(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``states`` have an arc for their letter, and that arc."""
        key = states << 21 | letters
        arc = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        found = self.key[arc] == key
        return found, arc[found]


def spans(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each ``begin`` to before its ``end``, with the number of its span."""
    sizes = end - begin
    owner = np.repeat(np.arange(len(begin)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[owner]


def one_edit_pairs(a: Acceptor, open_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the sequences that the acceptor, one edit and the acceptor again accept, each pair once.

    The edit stands where two sequences first differ.  ``open_end`` tells, for each sequence, whether a letter may follow
    its end; elsewhere that edit belongs to the neighbouring window.
    """
    if not len(a.key):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    edges, found = np.arange(len(a.child)), []
    # Replaced: two arcs leave one node, and the rest is the same.
    one, two = spans(edges + 1, np.searchsorted(a.parent, a.parent, side="right"))
    starts = [(a.state[a.child[one]], a.state[a.child[two]], a.first[a.child[one]], a.first[a.child[two]])]
    # Deleted: the longer one takes an arc that the shorter one leaves out, then both go on with another letter.
    ends = a.final[a.child] & a.final[a.parent] & open_end[a.first[a.parent]]
    found.append((a.first[a.child[ends]], a.first[a.parent[ends]]))
    edge, longer = a.leave(a.state[a.child])
    letter = a.key[longer] & (1 << 21) - 1
    other = letter != a.letter[edge]
    edge, longer, letter = edge[other], longer[other], letter[other]
    both, shorter = a.follow(a.state[a.parent[edge]], letter)
    edge, longer = edge[both], longer[both]
    starts.append((a.target[longer], a.target[shorter], a.first[a.child[edge]] + a.skipped[longer],
                   a.first[a.parent[edge]] + a.skipped[shorter]))
    left, right, i, j = (np.concatenate(x) for x in zip(*starts))
    while len(left):
        same = left == right
        row, step = spans(np.zeros(same.sum(), dtype=np.int64), a.words[left[same]])
        found.append((i[same][row] + step, j[same][row] + step))
        left, right, i, j = left[~same], right[~same], i[~same], j[~same]
        ends = a.state_final[left] & a.state_final[right]
        found.append((i[ends], j[ends]))
        row, one = a.leave(left)
        both, two = a.follow(right[row], a.key[one] & (1 << 21) - 1)
        row, one = row[both], one[both]
        left, right, i, j = a.target[one], a.target[two], i[row] + a.skipped[one], j[row] + a.skipped[two]
    return tuple(np.concatenate(x) for x in zip(*found))


def _composed(table: pa.Table) -> pa.Table:
    """The near words among those that share an initial state."""
    table = table.take(pc.sort_indices(table, sort_keys=[("state", "ascending"), ("rest", "ascending")]))
    start = table["state"].to_numpy()
    _, group, size = np.unique(start, return_inverse=True, return_counts=True)
    table = table.filter(pa.array(size[group] > 1))
    if not table.num_rows:
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()),
                         "near_n": pa.array([], pa.int64())})
    letters = np.frombuffer("".join(table["rest"].to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    acceptor = Acceptor(table["state"].to_numpy().view(np.uint64), letters,
                        pc.utf8_length(table["rest"]).to_numpy().astype(np.int64))
    i, j = one_edit_pairs(acceptor, table["open"].to_numpy())
    short = table["short"].to_numpy()
    wanted = short[i] | short[j]  # two longer words meet among words of their own length
    i, j = i[wanted], j[wanted]
    i, j = np.concatenate((i, j)), np.concatenate((j, i))
    return pa.table({"word": table["word"].take(pa.array(i)), "near": table["word"].take(pa.array(j)),
                     "near_n": table["n"].take(pa.array(j))})
