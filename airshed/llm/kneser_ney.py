"""Language-model scores from an interpolated modified Kneser-Ney n-gram model.

The model is counted over all training documents. First their words are counted and
numbered, frequent words first. Then each task counts the n-grams of its documents and
deals them to parts by their last two words. So a part has all that shorter n-grams and
contexts with these words need, and n-grams are shuffled once, as compressed columns of
word numbers. A frequent word before the last spreads its n-grams over several parts.

A part is written as sorted arrays of word numbers, one level for each length: from the
word before the last back to the earliest, then the words that follow. Workers map those
files into memory to score texts, so a model may be larger than a worker's memory and is
shared by all workers of a machine.

The folder of the model must be one that every worker can open by its path, such
as a mounted share. Files are written under another name and then renamed, so a
repeated task leaves the same files.

Words are parted by ASCII white space, A-Z lower-cased; every text ends with an
end token. A null text is an empty one. A task holds the words and n-grams of at least
one whole text, about 200 bytes for each word of a very long one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = b"\xff"  # the end token, a byte that UTF-8 text never holds
UNKNOWN, START, FIRST = 0, 1, 2  # word numbers; those of stored words begin at FIRST
ORDER = 3  # words in an n-gram
COUNTED, SCORED = 3_000_000, 1_000_000  # tokens handled at once
LARGE = 255  # counts from here on are stored apart
LONG = 16  # contexts with as many n-grams have their sums stored
OPEN_FILES = 400  # mapped by one worker at once
SHORT, HASHED = 64, 100_000  # bytes of words that are hashed together, and how many at once
MANY = 32  # values sought in one range that are worth a call of their own
DEALT = "part int, size long, data binary"


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and where each text starts."""
    data = (b" " + END + b" ").join([*((text or "").encode("utf-8", "replace") for text in texts), b" " * 8]).lower()
    codes = np.frombuffer(data, dtype=np.uint8)
    blank = (codes == 32) | (codes - np.uint8(9) < 5)
    first = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    sizes = np.flatnonzero(blank & np.append(False, ~blank[:-1])) - first
    ends = np.flatnonzero(codes[first] == END[0])
    hashes = [word_hashes(data, first[i:i + HASHED], sizes[i:i + HASHED]) for i in range(0, len(first), HASHED)]
    return np.concatenate(hashes), np.append(0, ends[:-1] + 1)


def word_hashes(data: bytes, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words at these places, with 8 bytes or more after the last one."""
    hashes = sizes.astype(np.uint64)
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
    own = np.flatnonzero(sizes <= SHORT)
    for at in range(0, SHORT, 8):
        own = own[sizes[own] > at]
        if not len(own):
            break
        h = hashes[own] * np.uint64(0x9E3779B97F4A7C15) ^ eights[first[own] + at] & masks[np.minimum(sizes[own] - at, 8)]
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            h ^= h >> np.uint64(33)
            h *= np.uint64(factor)
        hashes[own] = h ^ h >> np.uint64(33)
    for i in np.flatnonzero(sizes > SHORT).tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[first[i]:first[i] + sizes[i]])
    return hashes


def chunks(texts: pd.Series, most: int) -> Iterator[slice]:
    """Runs of texts of about ``most`` tokens; a longer text is a run of its own."""
    sizes = texts.str.len().fillna(0).to_numpy(dtype=np.int64) // 6 + 1
    run = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def windows(words: np.ndarray, starts: np.ndarray, order: int, before: int = START) -> list[np.ndarray]:
    """The words of the n-gram that ends at each token, first to last, with a start mark before a text."""
    place = np.arange(len(words)) - np.repeat(starts, np.diff(starts, append=len(words)))
    return [np.where(place >= back, np.roll(words, back), before) for back in range(order - 1, -1, -1)]


def changes(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the one before them."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def grouped(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of word numbers, first column first, and where each distinct row begins in it."""
    key, bits = np.zeros(len(columns[0]), dtype=np.uint64), 0
    for column in columns:
        more = int(column.max()).bit_length()
        if bits + more > 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
            bits = int(key.max()).bit_length()
        key = key << np.uint64(more) | column.astype(np.uint64)
        bits += more
    order = np.argsort(key)
    return order, changes(key[order])


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the places where it stands, in order."""
    if len(parts) and parts.max() < 2 ** 16:
        parts = parts.astype(np.uint16)  # sorted in one pass
    order = np.argsort(parts, kind="stable")
    edges = [*changes(parts[order]).tolist(), len(parts)]
    return ((int(parts[order[a]]), order[a:b]) for a, b in zip(edges, edges[1:]))


def deal(parts: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """One row for each part with its values, column by column; the first column is best sorted."""
    table, rows = np.stack([c.astype(np.uint64) for c in columns]), []
    for part, places in by_part(parts):
        own = table.take(places, axis=1)
        own[0, 1:] -= own[0, :-1].copy()
        # Bytes of like weight side by side, most of them zero, compress well.
        planes = own.view(np.uint8).reshape(len(columns), len(places), 8).transpose(0, 2, 1).tobytes()
        rows.append((part, len(planes), pa.compress(planes, "zstd", asbytes=True)))
    return pd.DataFrame(rows, columns=["part", "size", "data"])


def dealt(batches: Iterator[pd.DataFrame], width: int) -> tuple[int, np.ndarray] | None:
    """The part that a task got, and its columns."""
    part, tables = None, []
    for batch in batches:
        for part, size, data in batch.itertuples(index=False):
            planes = np.frombuffer(pa.decompress(data, size, "zstd"), dtype=np.uint8).reshape(width, 8, -1)
            table = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
            table[0] = np.cumsum(table[0], dtype=np.uint64)
            tables.append(table)
    return None if part is None else (int(part), np.concatenate(tables, axis=1))


def word_parts(words: np.ndarray, parts: int) -> np.ndarray:
    return (words >> np.uint64(20)) % np.uint64(parts)


def home_parts(words: np.ndarray, parts: int) -> np.ndarray:
    """The first part with n-grams in which the word stands before the last one."""
    return ((words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) % parts


def save(folder: str, name: str, values: np.ndarray) -> None:
    partial = f"{folder}/{name}.{os.getpid()}-{os.urandom(4).hex()}"
    with open(partial, "wb") as file:
        np.save(file, values)
    os.replace(partial, f"{folder}/{name}.npy")


def count_words(documents: DataFrame, folder: str, parts: int) -> DataFrame:
    """Write each part's words with their counts and numbers, and return its totals: ``name`` and ``value``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in chunks(batch["text"], COUNTED):
                words, n = np.unique(tokens(batch["text"].iloc[run].tolist())[0], return_counts=True)
                yield deal(word_parts(words, parts), words, n)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := dealt(batches, 2):
            part, (words, n) = found
            order = np.argsort(words)
            first = changes(words[order])
            n = np.add.reduceat(n[order], first).astype(np.int64)
            rank = np.empty(len(n), dtype=np.int64)
            rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
            save(folder, f"words-{part}", words[order[first]])
            save(folder, f"about-{part}", np.stack((rank * parts + part + FIRST, n), axis=1).astype(np.uint32))
            yield pd.DataFrame({"name": ["tokens", "words"], "value": [int(n.sum()), len(n)]})

    return documents.select("text").mapInPandas(count, DEALT).repartitionById(parts, "part").mapInPandas(
        write, "name string, value long")


def count_grams(documents: DataFrame, folder: str, order: int, parts: int, total: int) -> DataFrame:
    """The n-grams of each task's documents with their counts: the words before the last, nearest first, then the last."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(folder, parts, total)
        for batch in batches:
            for run in chunks(batch["text"], COUNTED):
                found = words.read(batch["text"].iloc[run].tolist(), order)
                gram = [found.numbers[word] for word in found.gram]
                home = home_parts(found.numbers, parts)[found.gram[0]]
                n = np.diff(found.first, append=len(found.rows))
                yield deal((home + gram[-1] % found.spread[found.gram[0]]) % parts, *gram, n)

    return documents.select("text").mapInPandas(count, DEALT)


def write_level(folder: str, part: int, context: list[np.ndarray], last: np.ndarray, n: np.ndarray) -> None:
    """Write sorted n-grams of one length."""
    name, first = f"{len(context) + 1}-{part}", changes(*context)
    save(folder, f"earliest{name}", context[-1][first].astype(np.uint32))
    if len(context) > 1:  # where the contexts begin that lengthen each shorter one
        save(folder, f"longer{name}", np.append(changes(*[word[first] for word in context[:-1]]), len(first)).astype(np.uint32))
    save(folder, f"grams{name}", np.append(first, len(last)).astype(np.uint32))
    save(folder, f"last{name}", last.astype(np.uint32))
    # Nearly all counts fit a byte; the places and values of the others stand apart.
    save(folder, f"counts{name}", np.minimum(n, LARGE).astype(np.uint8))
    large = np.flatnonzero(n >= LARGE)
    save(folder, f"large{name}", np.stack((large, n[large])))
    save(folder, f"numbers{name}", np.array([(n == k).sum() for k in range(1, 5)]))
    long = np.flatnonzero(np.diff(first, append=len(last)) >= LONG)
    save(folder, f"long{name}", np.column_stack((long, sums(n, first)[long])))


def sums(n: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each run of counts: their sum, and how many are 1, 2 or more."""
    if not len(first):
        return np.zeros((0, 4), dtype=np.int64)
    return np.stack([np.add.reduceat(v, first, dtype=np.int64) for v in (n, n == 1, n == 2, n > 2)], axis=1)


def write_grams(grams: DataFrame, folder: str, order: int, parts: int) -> DataFrame:
    """Write each part's n-grams of all lengths, and return how many distinct words its last words follow.

    The count of a shorter n-gram is the number of distinct words before it, or at the
    start of a text, where nothing can stand before it, how often it stands there.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = dealt(batches, order + 1)
        if found is None:
            return
        part, (*gram, n) = found
        n = n.astype(np.int64)
        for size in range(order, 0, -1):
            rows, first = grouped(gram)
            n = np.add.reduceat(n[rows], first)
            gram = [word[rows[first]] for word in gram]
            if size > 1:
                *context, last = gram
                write_level(folder, part, context, last, n)
                n = np.where(context[-2] == START, n, 1) if size > 2 else np.ones_like(n)
                gram = [*context[:-1], last]
        yield deal((gram[0] - np.uint64(FIRST)) % np.uint64(parts), gram[0], n)

    return grams.repartitionById(parts, "part").mapInPandas(write, DEALT)


def write_follows(follows: DataFrame, folder: str, parts: int) -> DataFrame:
    """Write how many distinct words each word follows, and return totals: ``name`` and ``value``."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := dealt(batches, 2):
            part, (words, n) = found
            n = np.bincount(((words - np.uint64(FIRST)) // np.uint64(parts)).astype(np.int64), n).astype(np.int64)
            save(folder, f"follows-{part}", n.astype(np.uint32))
            totals = {"kinds": int(n.sum())} | {f"follows{k}": int((n == k).sum()) for k in range(1, 5)}
            yield pd.DataFrame({"name": list(totals), "value": list(totals.values())})

    return follows.repartitionById(parts, "part").mapInPandas(write, "name string, value long")


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from the numbers of counts 1 to 4.

    Where a corpus stores its texts several times, high counts outnumber low ones and the
    estimates leave nothing for unseen words. Each that is not strictly between nothing
    and the whole count is replaced by the fixed discount, so no word has probability 0.
    """
    fixed = np.array([0, 0.5, 1.0, 1.5])
    if not (ones and twos and threes):
        return fixed
    y = ones / (ones + 2 * twos)
    off = np.array([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
    return np.where((off > 0) & (off < [1, 1, 2, 3]), off, fixed)


def train(documents: DataFrame, folder: str, order: int = ORDER) -> None:
    """Count a model of n-grams of ``order`` words, 2 or more, and write it to an empty folder."""
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(8, characters // 16_000_000 + 1)
    os.makedirs(folder)

    def totals_of(rows: DataFrame) -> dict[str, int]:
        return dict(rows.groupBy("name").agg(F.sum("value")).collect())

    totals = totals_of(count_words(documents, folder, parts))
    if totals.get("words", 0) + parts >= 2 ** 31:
        raise ValueError("more distinct words than their numbers can tell apart")
    grams = count_grams(documents, folder, order, parts, totals.get("tokens", 0))
    totals |= totals_of(write_follows(write_grams(grams, folder, order, parts), folder, parts))
    numbers = {size: np.zeros(4, dtype=np.int64) for size in range(2, order + 1)}
    for name in os.listdir(folder):
        if name.startswith("numbers") and name.endswith(".npy"):
            numbers[int(name.removeprefix("numbers").split("-")[0])] += np.load(f"{folder}/{name}")
    with open(f"{folder}/totals.json", "w", encoding="utf-8") as file:
        json.dump({"order": order, "parts": parts, "numbers": {k: n.tolist() for k, n in numbers.items()}, **totals}, file)


def search(table: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in its own sorted range of the table, or -1."""
    found, wanted = np.full(len(low), -1), wanted.astype(table.dtype)
    runs = changes(low)
    sizes = np.diff(runs, append=len(low))
    many = sizes >= MANY
    for a, b in zip(runs[many].tolist(), (runs + sizes)[many].tolist()):
        own = table[low[a]:high[a]]
        if len(own):
            at = np.minimum(np.searchsorted(own, wanted[a:b]), len(own) - 1)
            found[a:b] = np.where(own[at] == wanted[a:b], at + int(low[a]), -1)
    left = np.flatnonzero(np.repeat(~many, sizes) & (low < high))
    low, size, wanted = low[left].astype(np.int64), (high[left] - low[left]).astype(np.int64), wanted[left]
    place, active = low, np.arange(len(left))
    while len(active):
        half = size >> 1
        low = low + half * (table[low + half] <= wanted[active])
        size = size - half
        go = size > 1
        if not go.all():
            place[active] = low
            active, low, size = active[go], low[go], size[go]
    hit = table[place] == wanted
    found[left[hit]] = place[hit]
    return found


@dataclass
class Grams:
    """The words and n-grams of some texts; n-grams and tokens hold places in ``numbers``."""

    numbers: np.ndarray  # of the distinct words, sorted
    counts: np.ndarray  # of each in training
    spread: np.ndarray  # over how many parts n-grams are spread in which it stands before the last word
    tokens: np.ndarray
    starts: np.ndarray  # of each text
    gram: list[np.ndarray]  # distinct n-grams, sorted: the words before the last, nearest first, then the last
    rows: np.ndarray  # tokens in the order of the n-grams that end there
    first: np.ndarray  # where each n-gram begins in that order


@dataclass
class Words:
    """The counted words in a folder of ``parts`` parts and ``total`` tokens, opened by mapping its files."""

    folder: str
    parts: int
    total: int
    files: dict[str, np.ndarray | None] = field(default_factory=dict)

    def open(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            if len(self.files) >= OPEN_FILES:
                self.files.clear()
            path = f"{self.folder}/{name}.npy"
            self.files[name] = np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None
        return self.files[name]

    def read(self, texts: list[str | None], order: int) -> Grams:
        """The words of the texts, as far as they are counted, and their n-grams."""
        hashes, starts = tokens(texts)
        where, distinct = pd.factorize(hashes)
        about = np.zeros((len(distinct), 2), dtype=np.int64)
        for part, own in by_part(word_parts(distinct, self.parts)):
            table = self.open(f"words-{part}")
            if table is not None:
                at = np.minimum(np.searchsorted(table, distinct[own]), len(table) - 1)
                hit = table[at] == distinct[own]
                about[own[hit]] = self.open(f"about-{part}")[at[hit]]
        # A start mark is as frequent as the end token, which is the last one here.
        about = np.append(about, [[START, about[where[-1], 1]]], axis=0)
        numbers, first, place = np.unique(about[:, 0], return_index=True, return_inverse=True)
        counts = about[first, 1]
        # The n-grams of one word fill at most a quarter of a part.
        spread = np.minimum(1 + counts * self.parts * 4 // max(self.total, 1), self.parts)
        place = place.astype(np.int32)
        words = place[where]
        del hashes, where
        *context, last = windows(words, starts, order, place[-1])
        gram = [*context[::-1], last]
        rows, first = grouped(gram)
        return Grams(numbers, counts, spread, words, starts, [word[rows[first]] for word in gram], rows, first)


@dataclass
class Model:
    """A model in a folder, opened by mapping its files."""

    folder: str

    def __post_init__(self) -> None:
        with open(f"{self.folder}/totals.json", encoding="utf-8") as file:
            self.totals = json.load(file)
        self.parts, self.order = self.totals["parts"], self.totals["order"]
        self.off_grams = {int(size): discounts(*numbers) for size, numbers in self.totals["numbers"].items()}
        self.off_words = discounts(*[self.totals.get(f"follows{k}", 0) for k in range(1, 5)])
        self.words = Words(self.folder, self.parts, self.totals.get("tokens", 0))

    def _counts(self, name: str, places: np.ndarray) -> np.ndarray:
        n = self.words.open(f"counts{name}")[places].astype(np.int64)
        large = np.flatnonzero(n == LARGE)
        if len(large):
            at, counts = self.words.open(f"large{name}")
            n[large] = counts[np.searchsorted(at, places[large])]
        return n

    def _sums(self, size: int, part: int, contexts: np.ndarray) -> np.ndarray:
        """Of each context: the sum of the counts after it, and of what is taken off them."""
        name, off = f"{size}-{part}", self.off_grams[size]
        grams, found = self.words.open(f"grams{name}"), np.zeros((2, len(contexts)))
        first = grams[contexts].astype(np.int64)
        sizes = grams[contexts + 1] - first
        long, short = np.flatnonzero(sizes >= LONG), np.flatnonzero(sizes < LONG)
        stored = self.words.open(f"long{name}")
        _, total, *numbers = stored[np.searchsorted(stored[:, 0], contexts[long])].T
        found[:, long] = total, sum(n * taken for n, taken in zip(numbers, off[1:]))
        if len(short):
            begins = np.cumsum(sizes[short]) - sizes[short]
            n = self._counts(name, np.arange(sizes[short].sum()) + np.repeat(first[short] - begins, sizes[short]))
            found[:, short] = np.add.reduceat(n, begins), np.add.reduceat(off[np.minimum(n, 3)], begins)
        return found

    def _look_up(self, found: Grams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each n-gram, for each length from 2: the count, the sums of each context, and whose is which."""
        *context, last = found.gram
        begins = changes(*context)
        of = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(last)))
        last, home, spread = found.numbers[last], home_parts(found.numbers, self.parts)[context[0]], found.spread[context[0]]
        n = np.zeros((self.order - 1, len(last)), dtype=np.int64)
        known = np.zeros((self.order - 1, 2, len(begins)))
        # A context may have n-grams in several parts, each n-gram is in one.
        wide = spread[begins]
        grams_of = dict(by_part((home + last % spread) % self.parts))
        each = np.repeat(np.arange(len(begins)), wide)
        step = np.arange(len(each)) - np.repeat(np.cumsum(wide) - wide, wide)
        context = [found.numbers[word[begins]] for word in context]
        node = np.empty(len(begins), dtype=np.int64)
        for part, own in by_part((home[begins][each] + step) % self.parts):
            nearest = self.words.open(f"earliest2-{part}")
            if nearest is None:
                continue
            own, ends = each[own], grams_of.get(part, np.empty(0, dtype=np.int64))
            wanted = context[0][own].astype(nearest.dtype)
            at = np.minimum(np.searchsorted(nearest, wanted), len(nearest) - 1)
            at[nearest[at] != wanted] = -1
            for size in range(2, self.order + 1):
                name = f"{size}-{part}"
                if size > 2:
                    longer = self.words.open(f"longer{name}")
                    at = search(self.words.open(f"earliest{name}"), longer[at], longer[at + 1], context[size - 2][own])
                node[own] = at
                own, at = own[at >= 0], at[at >= 0]
                # Contexts that differ in earlier words only have the same sums.
                first = changes(at)
                for total, more in zip(known[size - 2], self._sums(size, part, at[first])):
                    total[own] += np.repeat(more, np.diff(first, append=len(at)))
                after = node[of[ends]]
                ends, after = ends[after >= 0], after[after >= 0]
                grams = self.words.open(f"grams{name}")
                at_last = search(self.words.open(f"last{name}"), grams[after], grams[after + 1], last[ends])
                n[size - 2, ends[at_last >= 0]] = self._counts(name, at_last[at_last >= 0])
        return n, known, of

    def score(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Of each text: tokens, known tokens, and log10 probability by single counts and by the model."""
        found = self.words.read(texts, self.order)
        follows = np.zeros(len(found.numbers), dtype=np.int64)
        stored = np.flatnonzero(found.numbers >= FIRST)
        for part, own in by_part((found.numbers[stored] - FIRST) % self.parts):
            follows[stored[own]] = self.words.open(f"follows-{part}")[(found.numbers[stored[own]] - FIRST) // self.parts]
        trained, vocabulary, kinds = (self.totals.get(k, 0) for k in ("tokens", "words", "kinds"))
        # A word's share of all distinct pairs, with what is taken off spread over all words and one unknown.
        spare = sum(self.off_words[k] * n for k, n in self._numbers()) / kinds if kinds else 1.0
        chance = np.maximum(follows - self.off_words[np.minimum(follows, 3)], 0) / max(kinds, 1) + spare / (vocabulary + 1)
        chance = chance[found.gram[-1]]
        grams, contexts, of = self._look_up(found)
        for size, n, (total, taken) in zip(range(2, self.order + 1), grams, contexts):
            off = self.off_grams[size]
            # What is taken off the n-grams of a context goes to the shorter n-gram's chance.
            rest = np.where(total > 0, taken / np.maximum(total, 1), 1)
            chance = np.maximum(n - off[np.minimum(n, 3)], 0) / np.maximum(total, 1)[of] + rest[of] * chance
        score = np.empty(len(found.rows))
        score[found.rows] = np.repeat(np.log10(chance), np.diff(found.first, append=len(found.rows)))
        base = np.log10((found.counts + 1) / (trained + vocabulary + 1))
        return {"n_tokens": np.diff(found.starts, append=len(found.tokens)),
                "n_known": np.add.reduceat((found.counts > 0).astype(np.int64)[found.tokens], found.starts),
                "train_tokens": np.full(len(texts), trained),
                "base_score": np.add.reduceat(base[found.tokens], found.starts), "score": np.add.reduceat(score, found.starts)}

    def _numbers(self) -> list[tuple[int, int]]:
        """Numbers of words that follow 1, 2, and more distinct words."""
        one, two = (self.totals.get(f"follows{k}", 0) for k in (1, 2))
        return [(1, one), (2, two), (3, self.totals.get("words", 0) - one - two)]


def score_texts(documents: DataFrame, folder: str) -> DataFrame:
    """The documents with scores by the model in ``folder`` instead of their text.

    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one counts of single words), ``score``
    (log10 probability by the model) and ``perplexity``.
    """
    @F.pandas_udf("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Model(folder)
        for texts in batches:
            parts = [pd.DataFrame(model.score(texts.iloc[run].tolist())) for run in chunks(texts, SCORED)]
            yield pd.concat(parts, ignore_index=True)

    others = [f"`{c}`" for c in documents.columns if c != "text"]
    return documents.select(*others, score("text").alias("_scores")).select(*others, "_scores.*").withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
