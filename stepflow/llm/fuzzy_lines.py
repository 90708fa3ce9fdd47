"""Remove lines that occur before in the corpus, exactly or with small edits.

Lines are compared by their words after lower-casing, with digits made equal and punctuation dropped.
Equal lines are one key from the start. Two lines are similar if the edit distance of their words is at
most a tenth of the longer one's length.

Every line gets a SimHash in blocks. A word votes in one block only, which its own hash chooses, so an
edit changes two blocks at most: that of the word that goes and that of the word that comes. A line in
which k edits are allowed has more than 2k blocks, so at least one stays equal, and lines with an equal
block share a node. Nodes with many lines are compared block by block. A node links its promising pairs:
those whose lengths and parities (of the number of words that fall on each of 128 bits, of which an edit
changes two at most) allow so few edits. The edit distances are computed inside the clusters that these
links connect. Connected lines keep one occurrence, the first in document order.

The parities of all words of a long line would look random after the edits it allows. Its blocks
therefore form groups, each with parities of its own. In one group at least, no more than its share of
the words changes, so one of its blocks stays equal and its parities differ in few bits. No similar pair
is lost, whatever the length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stepflow.llm.clusters import key_runs, links_inside
from stepflow.llm.components import connected_components
from stepflow.llm.keyfilter import key_bitmap, may_hold
from stepflow.llm.scratch import stored
from stepflow.llm.textarrays import mix, seeded, slices, text_bytes, word_hashes

LEAST_WORDS = 5
PERCENT = 90
COMPARED_WORDS = 100_000
COMPARED_PAIRS = 500_000
RUN_ROWS = 1 << 17
NODE_BLOCK = 4_096
BITMAP_WORDS = 1 << 22

BROADCAST_ROWS = 100_000
#: Blocks are dealt by their highest bits into so many shares, each small enough for one task.
BLOCK_SHARES = 1024
KEY_BITS = np.uint64((1 << 24) - 1)

#: Blocks of a line that allows more edits than this many changes form groups. In one of them no more words change.
MOST_CHANGES = 24

#: Lines have blocks for one of these numbers of edits, the next that is large enough.
EDIT_STEPS = np.unique(np.ceil(1.2 ** np.arange(100)).astype(np.int64))

_ORDER = seeded(4096, 41)
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[48:58] = 48
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def line_words(data: np.ndarray, ends: np.ndarray, least_words: int = LEAST_WORDS):
    """Of lines with enough words: text, number in the text, key, word count; and all their word hashes in a row.

    The key is a hash of the line's normalized words in order.
    """
    heads = np.unique(np.concatenate([ends[:-1], np.flatnonzero(data == 10) + 1]))
    heads = heads[heads < len(data)]
    text = np.searchsorted(ends, heads, "right") - 1
    number = np.arange(len(heads)) - np.searchsorted(heads, ends[:-1])[text]
    hashes, _, first = word_hashes(_PLAIN[data], np.append(heads, len(data)), lower=False)
    sizes = np.diff(first)
    enough = sizes >= max(1, least_words)
    hashes, sizes = hashes[np.repeat(enough, sizes)], sizes[enough]
    if not len(sizes):
        return text[enough], number[enough], np.zeros(0, np.uint64), sizes, hashes
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    placed = mix(hashes * _ORDER[place & 4095] + (place >> 12).astype(np.uint64))
    return text[enough], number[enough], mix(np.add.reduceat(placed, starts)), sizes, hashes


def most_edits(sizes):
    """Edits that similar lines may differ in, by the length of the longer one."""
    return (100 - PERCENT) * sizes // 100


def parities(hashes: np.ndarray, sizes: np.ndarray, half: int, counted: np.ndarray | bool = True) -> np.ndarray:
    """For each line, which of 128 bits an odd number of its counted words falls on: the first 64 or the others."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    return np.bitwise_xor.reduceat((((hashes >> np.uint64(6) & np.uint64(1)) == half) & counted).astype(np.uint64) << (hashes & np.uint64(63)), np.cumsum(sizes) - sizes)


def _occurrences(least_words: int):
    """Rows (id, line, key, mark, sketch, size, words) of all lines with enough words."""

    def rows(batches):
        for batch in slices(batches):
            text, number, keys, sizes, hashes = line_words(*text_bytes(batch.column("text")), least_words)
            ends = np.append(0, 4 * np.cumsum(sizes)).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer((hashes >> np.uint64(32)).astype(np.uint32))])
            marks = [pa.array(parities(hashes, sizes, half).view(np.int64)) for half in (0, 1)]
            columns = [batch.column("id").take(pa.array(text)), pa.array(number), pa.array(keys.view(np.int64)), *marks, pa.array(sizes.astype(np.int32)), words]
            yield pa.record_batch(columns, ["id", "line", "key", "mark", "sketch", "size", "words"])

    return rows


def _packed_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted keys, their former places) of small numbers; equal keys keep their order. Faster than argsort."""
    bits = len(keys).bit_length()
    packed = np.sort(keys << bits | np.arange(len(keys)))
    return packed >> bits, packed & (1 << bits) - 1


def line_votes(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 32-bit hash for each word of each line, ascending. A word that comes again counts as another word."""
    again = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 32 | words)
    heads = np.flatnonzero(np.append(True, again[1:] != again[:-1])[: len(again)])
    turn = np.arange(len(again)) - np.repeat(heads, np.diff(heads, append=len(again)))
    hashes = mix((again & 0xFFFFFFFF).astype(np.uint64) + turn.astype(np.uint64) * _ORDER[0]) >> np.uint64(32)
    return np.sort((again >> 32 << 32).view(np.uint64) | hashes) & np.uint64(0xFFFFFFFF)


def _majority(votes: np.ndarray, ends: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each run of votes, given its last one and its length: which of 32 bits are set in more than half of them."""
    # A byte for each bit, eight of them added at once; sums over 255 carry alike for equal runs.
    sums = np.empty((len(ends), 4), np.uint64)
    for k in range(4):
        total = np.cumsum(_SPREAD[votes.view(np.int64) >> 8 * k & 255])[ends]
        sums[0:1, k], sums[1:, k] = total[:1], total[1:] - total[:-1]
    return np.packbits(sums.view(np.uint8) > np.minimum(count // 2, 127).astype(np.uint8)[:, None], axis=1).view(np.uint32)[:, 0]


def _group_parities(votes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each run of votes, given the number of votes up to its end: which of 128 bits an odd number of them falls on."""
    bits = np.uint64(1) << (votes & np.uint64(63))
    upper = bits * (votes >> np.uint64(6) & np.uint64(1))
    odd = np.zeros((2, len(votes) + 1), np.uint64)
    for half, some in enumerate((bits ^ upper, upper)):
        np.bitwise_xor.accumulate(some, out=odd[half, 1:])
    odd = odd[:, np.append(0, after)]
    return odd[:, 1:] ^ odd[:, :-1]


def simhash_blocks(votes: np.ndarray, sizes: np.ndarray, edits: np.ndarray, marked: bool = True):
    """(line, hash, two parities) arrays of the SimHash blocks of lines (line_votes in a row) that allow so many edits.

    The hash covers the block's number, its majority bits and how many words voted. The parities are those
    of the words in the block's group, or None unless `marked`.

    `edits` edits change 2 * edits blocks at most, so in one group fewer than `kept` blocks change. Of the
    others, the one with the most words has fewer than `kept` blocks before it in either line. So the poorest
    blocks, which many lines share by chance, can be left out. Should all unchanged blocks be empty, both
    lines have fewer than `kept` blocks with words in that group; such groups share a node of their own.
    """
    groups = 2 * edits // (MOST_CHANGES + 1) + 1
    kept = 2 * edits // groups + 1
    blocks = kept + 2 + kept // 5
    total = groups * blocks
    if not len(votes):
        return np.zeros(0, np.int64), votes, np.zeros((2, 0), np.uint64) if marked else None
    # Blocks and groups of all lines are numbered through.
    first, first_group = np.cumsum(total) - total, np.cumsum(groups) - groups
    # Ascending votes fall on ascending blocks.
    place = np.repeat(first, sizes) + (votes * np.repeat(total.astype(np.uint64), sizes) >> np.uint64(32)).view(np.int64)
    votes = mix(votes)
    ends = np.flatnonzero(np.append(place[1:] != place[:-1], True))
    count, place = np.diff(ends, prepend=-1), place[ends]
    line = np.searchsorted(first, place, "right") - 1
    majority = _majority(votes, ends, count)
    number = place - first[line]
    group = first_group[line] + number // blocks[line]

    filled = np.bincount(group, minlength=groups.sum())
    after = np.cumsum(filled)
    marks = _group_parities(votes, np.append(0, ends + 1)[after]) if marked else None

    most = int(count.max())
    order = _packed_order(group * (most + 1) + most - count)[1]
    order = order[np.arange(len(order)) - (after - filled)[group] < kept[line]]
    owner = np.repeat(np.arange(len(sizes)), groups)
    sparse = np.flatnonzero(filled < kept[owner])
    at, of = np.append(number[order], sparse - first_group[owner[sparse]]), np.append(line[order], owner[sparse])
    content = np.append(majority[order] + _ORDER[count[order] % 4096], np.zeros(len(sparse), np.uint64))
    return of, mix(content + mix((at << 32 | total[of]).astype(np.uint64))), marks[:, np.append(group[order], sparse)] if marked else None


def line_blocks(words: np.ndarray, sizes: np.ndarray, marked: bool = True):
    """(line, hash, two parities) arrays of the blocks by which lines find all that may be similar, shorter and longer ones."""
    votes = line_votes(words, sizes)
    own, longer = most_edits(sizes), most_edits(100 * sizes // PERCENT)
    least, most = np.searchsorted(EDIT_STEPS, own), np.searchsorted(EDIT_STEPS, longer)
    for steps, some in ((least, own > 0), (most, (longer > 0) & ((most > least) | (own == 0)))):
        line, nodes, marks = simhash_blocks(votes[np.repeat(some, sizes)], sizes[some], EDIT_STEPS[steps[some]], marked)
        yield np.flatnonzero(some)[line], nodes, marks


def _line_slices(batches, lines: int = 2048):
    """(batch, words of all lines in a row, sizes) of a few thousand lines at a time."""
    for batch in batches:
        for a in range(0, batch.num_rows, lines):
            some = batch.slice(a, lines)
            words = some.column("words").cast(pa.large_binary())
            ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
            yield some, np.frombuffer(words.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint32), np.diff(ends) // 4


def _own_blocks(batches):
    """Each line's blocks, with the lowest bits of the hash replaced by some of the line's key: many in one row, by their highest bits."""
    for batch, words, sizes in _line_slices(batches, 8192):
        keys = batch.column("key").to_numpy().view(np.uint64)
        blocks = np.sort(np.concatenate([nodes & ~KEY_BITS | keys[line] & KEY_BITS for line, nodes, _ in line_blocks(words, sizes, marked=False)]))
        ends = np.searchsorted(blocks, np.arange(1, BLOCK_SHARES, dtype=np.uint64) * np.uint64((1 << 64) // BLOCK_SHARES))
        ends = pa.py_buffer((8 * np.concatenate([[0], ends, [len(blocks)]])).astype(np.int32))
        yield pa.record_batch([pa.array(np.arange(BLOCK_SHARES)), pa.Array.from_buffers(pa.binary(), BLOCK_SHARES, [None, ends, pa.py_buffer(blocks)])], ["share", "blocks"])


def _shared_nodes(batches):
    """Rows (short, n) of the nodes in which different lines meet, from blocks sorted by share."""
    for share in key_runs(batches, "share"):
        blocks = np.sort(np.concatenate([np.frombuffer(b, np.uint64) for b in share.column("blocks").to_pylist()]))
        if not len(blocks):
            continue
        nodes = blocks.view(np.int64) >> 24
        starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        n = np.diff(starts, append=len(nodes))
        shared = blocks[starts] != blocks[starts + n - 1]
        yield pa.record_batch([pa.array(nodes[starts[shared]]), pa.array(n[shared])], ["short", "n"])


def _shared_blocks(shared: np.ndarray):
    """Rows (node, key, mark, sketch, size) of the blocks in the bitmap. Equal lines of a slice count once."""

    def rows(batches):
        for batch, words, sizes in _line_slices(batches):
            first = np.zeros(len(sizes), bool)
            first[np.unique(batch.column("key").to_numpy(), return_index=True)[1]] = True
            for line, nodes, marks in line_blocks(words, sizes):
                held = first[line] & may_hold(shared, (nodes.view(np.int64) >> 24).view(np.uint64))
                keys, lengths = batch.select(["key", "size"]).take(pa.array(line[held])).columns
                node, mark, sketch = (pa.array(column[held].view(np.int64)) for column in (nodes, *marks))
                yield pa.record_batch([node, keys, mark, sketch, lengths], ["node", "key", "mark", "sketch", "size"])

    return rows


def _as_number(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def edit_distances(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Edit distance of a word sequence to each of the others, by Myers' bit-vector algorithm.

    up and down say whether the distance grows or shrinks from one word of a sequence to the next. All
    sequences lie in one large number, each with a spare bit after it that stops carries.
    """
    sizes = np.array([len(other) for other in others])
    ends = np.cumsum(sizes + 1)
    used, heads = np.ones(ends[-1], bool), np.zeros(ends[-1], bool)
    used[ends - 1], heads[ends - 1 - sizes] = False, True
    words = np.zeros(ends[-1], np.result_type(*others))
    words[used] = np.concatenate(others)
    rows, first = _as_number(used), _as_number(heads & used)
    names, places = np.unique(one), {}
    for some in np.array_split(names, 1 + len(names) * len(words) // COMPARED_PAIRS):
        found = np.packbits((words == some[:, None]) & used, axis=1, bitorder="little")
        places.update((word, int.from_bytes(bits.tobytes(), "little")) for word, bits in zip(some.tolist(), found))
    up, down = rows, 0
    for word in one.tolist():
        same = places[word]
        across = ((same & up) + up ^ up) | same
        grows = ((down | rows & ~(across | up)) << 1 | first) & rows
        shrinks = (up & across) << 1 & rows
        up, down = shrinks | rows & ~(same | down | grows), grows & (same | down)
    size = -(-int(ends[-1]) // 8)
    up, down = (np.unpackbits(np.frombuffer(n.to_bytes(size, "little"), np.uint8), bitorder="little", count=ends[-1]).astype(np.int64) for n in (up, down))
    return len(one) + np.add.reduceat(up - down, ends - 1 - sizes)


def few_edits(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which word sequences are PERCENT similar to one: 1 minus the edit distance over the longer one's length."""
    sizes = np.array([len(other) for other in others])
    return edit_distances(one, others) <= most_edits(np.maximum(sizes, len(one)))


def _promising(lines: np.ndarray, one: np.ndarray, most: int | None = None) -> np.ndarray:
    """Which lines (rows of mark, sketch and size) may be similar to one, or to those of the same place in it.

    Every edit changes two parities at most; `most` is a lower limit for parities of a group of words.
    """
    edits = most_edits(np.maximum(lines[2], one[2]))
    differ = np.bitwise_count(lines[0] ^ one[0]).astype(np.uint64) + np.bitwise_count(lines[1] ^ one[1])
    return (differ <= (2 * edits if most is None else np.minimum(2 * edits, np.uint64(most)))) & (np.maximum(lines[2], one[2]) - np.minimum(lines[2], one[2]) <= edits)


def _alike(batches):
    """Links (a, b) that connect the promising pairs of each node.

    All nodes of a batch advance together. In each step a node takes one line, a reached one if there is
    any, and links it to all lines that are still unreached and promising.
    """
    for table in _whole_runs(batches, "node"):
        nodes, keys, *lines = (table.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("node", "key", "mark", "sketch", "size"))
        lines, links = np.stack(lines), []
        new = np.ones(len(nodes), bool)
        left = np.arange(len(nodes))
        while len(left):
            starts = np.flatnonzero(np.append(True, nodes[left[1:]] != nodes[left[:-1]]))
            sizes = np.diff(starts, append=len(left))
            taken = np.minimum.reduceat(left + len(nodes) * new[left], starts) % len(nodes)
            new[taken] = False
            by = np.repeat(taken, sizes)
            some, by = left[new[left]], by[new[left]]
            near = _promising(lines[:, some], lines[:, by], MOST_CHANGES)
            links.append((by[near], some[near]))
            new[some[near]] = False
            # A node is through when it has no unreached line.
            unreached = np.repeat(np.logical_or.reduceat(new[left], starts), sizes)
            left = left[unreached & (left != np.repeat(taken, sizes))]
        yield pa.record_batch([pa.array(keys[np.concatenate(side)].view(np.int64)) for side in zip(*links)], ["a", "b"])


def _whole_runs(batches, key: str, rows: int = RUN_ROWS):
    """Tables of about so many rows, or one longer run, from batches sorted by the key, cut so that no run of equal keys is parted."""
    parts, n = [], 0
    for batch in batches:
        parts.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        parts, n = table.slice(cut).to_batches(), 0
    if parts:
        table = pa.Table.from_batches(parts).combine_chunks()
        if table.num_rows:
            yield table


def _candidates(lines: DataFrame) -> DataFrame:
    """Clusters (id, component) of keys to compare, which hold every similar pair."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = lines.mapInArrow(_own_blocks, "share long, blocks binary").repartition(parts, "share").sortWithinPartitions("share")
    nodes = stored(blocks.mapInArrow(_shared_nodes, "short long, n long"), "nodes")
    shared = key_bitmap(nodes, F.col("short"), BITMAP_WORDS)
    members = lines.mapInArrow(_shared_blocks(shared), "node long, key long, mark long, sketch long, size int")
    crowded = nodes.where(F.col("n") > NODE_BLOCK).select("short", F.ceil(F.col("n") / NODE_BLOCK).alias("blocks"))
    if crowded.count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    dealt = members.join(crowded, F.shiftright("node", 24) == F.col("short"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("key"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).where("blocks = 1 or own != other")
    dealt = dealt.withColumn("node", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))).select("node", "key", "mark", "sketch", "size")
    return connected_components(dealt.repartition(parts, "node").sortWithinPartitions("node").mapInArrow(_alike, "a long, b long"))


def _pairs_to_compare(task: np.ndarray, side: np.ndarray, component: np.ndarray, lines: np.ndarray):
    """(row, rows that may be similar to it) of rows sorted by task: side 0 with itself, and side 1 with side 2."""
    starts = np.searchsorted(task, task)
    sizes = np.where(side < 2, np.searchsorted(task, task, "right") - starts, 0)
    turns = np.cumsum(sizes) // COMPARED_PAIRS
    for rows in np.split(np.arange(len(task)), np.flatnonzero(np.diff(turns)) + 1):
        one = np.repeat(rows, sizes[rows])
        two = np.arange(len(one)) + np.repeat(starts[rows] - np.cumsum(sizes[rows]) + sizes[rows], sizes[rows])
        some = ((side[two] == 2) | (side[two] == 0) & (two > one)) & (component[one] != component[two])
        one, two = one[some], two[some]
        near = _promising(lines[:, two], lines[:, one])
        one, two = one[near], two[near]
        if len(one):
            heads = np.flatnonzero(np.append(True, one[1:] != one[:-1]))
            yield from zip(one[heads], np.split(two, heads[1:]))


def _linked(batches):
    """Links (a, b) between similar lines of each task, without those that earlier ones make needless."""
    for table in _whole_runs(batches, "task", RUN_ROWS // 16):
        keys, task, side, parent = (table.column(c).to_numpy() for c in ("id", "task", "side", "component"))
        parent = parent.copy()
        lines = np.stack([table.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("mark1", "mark2", "size")])
        sizes = lines[2].astype(np.int64)
        words = [np.frombuffer(w, np.uint32) for w in table.column("words").to_pylist()]
        names, places = np.unique(np.concatenate(words), return_inverse=True)
        sets = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(names) + places)
        row, places = np.divmod(sets, len(names))
        kinds = np.bincount(row, minlength=len(sizes))
        starts = np.cumsum(kinds) - kinds
        held = np.zeros(len(names), bool)
        one, two = [], []
        for k, other in _pairs_to_compare(task, side, parent.copy(), lines):
            # Every word that only one line has takes an edit.
            other = other[parent[other] != parent[k]]
            other = other[100 * np.abs(kinds[other] - kinds[k]) <= (100 - PERCENT) * np.maximum(sizes[other], sizes[k])]
            if not len(other):
                continue
            own = places[starts[k] : starts[k] + kinds[k]]
            heads = np.cumsum(kinds[other]) - kinds[other]
            held[own] = True
            shared = np.add.reduceat(held[places[np.repeat(starts[other] - heads, kinds[other]) + np.arange(kinds[other].sum())]], heads, dtype=np.int64)
            held[own] = False
            other = other[100 * (np.maximum(kinds[other], kinds[k]) - shared) <= (100 - PERCENT) * np.maximum(sizes[other], sizes[k])]
            some = max(1, COMPARED_WORDS // int(sizes[k]))
            while len(other):
                now, other = other[:some], other[some:]
                for at in now[few_edits(words[k], [words[at] for at in now])]:
                    if parent[at] != parent[k]:
                        one.append(keys[k])
                        two.append(keys[at])
                        parent[parent == parent[at]] = parent[k]
                other = other[parent[other] != parent[k]]
        if one:
            yield pa.record_batch([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["a", "b"])


def _similar_lines(lines: DataFrame) -> DataFrame:
    """Verified links (a, b) that connect all similar keys."""
    clusters = stored(_candidates(lines), "clusters")
    found = lines.select(F.col("key").alias("id"), "words", F.col("mark").alias("mark1"), F.col("sketch").alias("mark2"), "size")
    found = found.join(clusters.select("id"), "id", "left_semi")
    words = stored(found.groupBy("id").agg(*(F.first(c).alias(c) for c in ("words", "mark1", "mark2", "size"))), "lines")

    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows, but much work

    def compare(tasks: DataFrame) -> DataFrame:
        return tasks.join(words, "id").repartition(parts, "task").sortWithinPartitions("task").mapInArrow(_linked, "a long, b long")

    return links_inside(clusters, words.select("id", F.lit(0).alias("sketch")), compare)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents that lose lines: doc_id, lines (sorted numbers, from 0).

    A line of fewer than least_words words never goes; with 1, repeats of all lines but blank ones do. The first occurrence, by id and then line, of each
    group stays. Rows that repeat an id are treated alike, and rows with a NULL id are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    found = stored(texts.mapInArrow(_occurrences(least_words), "id long, line long, key long, mark long, sketch long, size int, words binary"), "lines")
    keys = stored(found.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("head")), "keys")
    groups = connected_components(_similar_lines(found)).toDF("key", "group")
    joined = keys.join(groups, "key", "inner")
    heads = joined.groupBy("group").agg(F.min("head").alias("keep"))
    keep = joined.join(heads, "group").select("key", "keep").union(keys.where("n > 1").join(groups, "key", "left_anti").select("key", F.col("head").alias("keep")))
    gone = found.select("id", "line", "key").join(keep, "key").where((F.col("id") != F.col("keep.id")) | (F.col("line") != F.col("keep.line")))
    return gone.groupBy(F.col("id").alias("doc_id")).agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """docs with its repeated lines taken out of the text, all other columns and rows unchanged.

    An added column n_removed_lines counts them. A NULL text stays NULL, and a text of which every line
    goes becomes empty.
    """
    gone = repeated_lines(docs, id_col, text_col, least_words).select(F.col("doc_id").alias("_stepflow_id"), F.col("lines").alias("_stepflow_lines"))
    # The lines between one removed line and the next, for each; the outer transform splits the text only once.
    before, after = "if(i = 0, -1, get(_stepflow_lines, i - 1))", "coalesce(get(_stepflow_lines, i), size(all))"
    between = f"slice(all, cast({before} + 2 as int), cast({after} - {before} - 1 as int))"
    left = f"array_join(transform(array(split(_stepflow_text, '\\n', -1)), all -> flatten(transform(sequence(0, size(_stepflow_lines)), i -> {between})))[0], '\\n')"
    joined = docs.join(gone, docs[id_col] == gone["_stepflow_id"], "left").withColumn("_stepflow_text", F.col(text_col).cast("string"))
    text = F.when(F.col("_stepflow_lines").isNull(), F.col("_stepflow_text")).otherwise(F.expr(left))
    return joined.withColumns({text_col: text, "n_removed_lines": F.coalesce(F.size("_stepflow_lines"), F.lit(0))}).drop("_stepflow_id", "_stepflow_lines", "_stepflow_text")
