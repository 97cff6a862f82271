"""Remove passages that an earlier document already holds.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Comparing every suffix of the corpus would move it
many times over, so suffixes are first thinned: each ``LENGTH`` bytes belong to
the ``GRAM``-byte string in them with the least hash, their anchor. Equal strings
have equal anchors, so only suffixes at anchors that several texts share can match.
Those are sorted by the polynomial hashes of their first ``LENGTH`` bytes,
updated from one start to the next, and neighbours with equal hashes are
compared byte by byte before anything is removed.

Occurrences of a frequent anchor would all meet in one task. Their strings are
dealt out one by one instead, and of equal ones near each other only that of the
smallest id is compared with the rest of the corpus; the others follow from it.

Null text is empty. Rows without id come after all others; rows with the same
id don't remove from each other.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.common import utf8_pieces, with_workers

LENGTH, GRAM = 50, 20
#: Grams in LENGTH bytes, and so the possible starts of a match around an anchor.
STARTS = LENGTH - GRAM + 1
#: Bytes of text around an anchor that its matches can cover.
CONTEXT = LENGTH + STARTS - 1
#: Bytes of text per group of documents, and per group of anchors.
TEXT_GROUP, ANCHOR_GROUP = 4 << 20, 16 << 20
#: Occurrences from which an anchor is frequent, and strings or contexts built at once.
FREQUENT, SLICE = 1 << 16, 1 << 16
#: An occurrence that is removed if another one is.
LINK = np.dtype([("keys", np.int64), ("place", np.int32), ("to", [("keys", np.int64), ("place", np.int32)])])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_NONE = np.iinfo(np.uint64).max


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _sliding(values: np.ndarray, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over each value and the STARTS - 1 after it."""
    out, width = np.append(values, np.full(STARTS, fill, values.dtype)), 1
    while 2 * width <= STARTS:
        out[:-width] = pick(out[:-width], out[width:])
        width *= 2
    rest = STARTS - width
    out[: len(out) - rest] = pick(out[: len(out) - rest], out[rest:])
    return out[: len(values)]


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, place, and hash of every anchor, with the first and last
    start of the strings that belong to it. Places count from the begin of ``data``."""
    if len(data) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64), none, none
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(_BASE, len(data)), dtype=np.uint64)])
    gram = (prefix[GRAM:] - prefix[:-GRAM]) * _powers(_INVERSE, len(data) - GRAM + 1)
    gram ^= gram >> np.uint64(32)
    gram *= _MIX
    gram ^= gram >> np.uint64(29)
    place = np.arange(len(gram))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(gram)]
    # The place in the lower half makes the leftmost of equal grams the least.
    least = _sliding(gram >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64), np.minimum, _NONE)
    least[offsets[1:][text] - place < LENGTH] = _NONE
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    held = least[first] != _NONE
    first, last = first[held], last[held]
    at = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return text[at], at, gram[at] * _MIX, first, last


def _split_hash(gram: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Group of an anchor and the number that tells it from others there."""
    return (gram >> np.uint64(32)).astype(np.int64) % groups, gram.astype(np.uint32)


def _contexts(data: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The CONTEXT bytes from STARTS - 1 before each anchor; zeros outside the strings that belong to it."""
    place = (at - (STARTS - 1))[:, None] + np.arange(CONTEXT)
    inside = (place >= first[:, None]) & (place < last[:, None] + LENGTH)
    return np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint8)


def earlier_starts(context: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each anchor, a bit per start whose LENGTH bytes begin in a document with a smaller id too.

    ``first`` and ``last`` bound the starts that belong to the anchor."""
    found = np.zeros(len(context), np.uint32)
    code = np.zeros(len(context), np.uint64)
    base, top = np.uint64(_BASE), np.uint64(pow(_BASE, LENGTH - 1, 1 << 64))
    for i in range(LENGTH):
        code = code * base + context[:, i]
    for start in range(STARTS):
        if start:
            code = (code - context[:, start - 1] * top) * base + context[:, start + LENGTH - 1]
        rows = np.flatnonzero((first <= start) & (start <= last))
        if len(rows) < 2:
            continue
        rows = rows[np.argsort(code[rows], kind="stable")]
        same = code[rows[1:]] == code[rows[:-1]]
        pair = np.flatnonzero(same)
        equal = (context[rows[pair], start : start + LENGTH] == context[rows[pair + 1], start : start + LENGTH]).all(axis=1)
        same[pair] = equal
        run = np.flatnonzero(np.append(True, ~same))
        least = np.repeat(np.minimum.reduceat(owner[rows], run), np.diff(np.append(run, len(rows))))
        found[rows[least < owner[rows]]] |= np.uint32(1 << start)
    return found


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _packed(groups: np.ndarray, columns: dict[str, np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per group with its values of each column as bytes."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    cuts = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups)) if len(groups) else np.zeros(1, int)
    rows = {names[0]: pa.array(groups[cuts[:-1]], pa.int64())}
    for name, values in columns.items():
        values = values[order]
        rows[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def _numbered(groups: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """One number for an anchor; a chance match only costs a comparison."""
    return groups.astype(np.uint64) << np.uint64(32) | gram


def deal_out(data: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray, keys: np.ndarray, offset: np.ndarray):
    """Split the occurrences of frequent anchors into their strings.

    Returns the hash and the columns of one string of each kind, of the smallest
    owner; per anchor, a bit per start that a smaller owner has too; and links to
    the first result from equal strings of the same owner."""
    count = last - first + 1
    begin = np.cumsum(count) - count
    which = np.repeat(np.arange(len(at)), count)
    start = np.arange(len(which)) - begin[which] + first[which]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[start]
    _, kind = np.unique(strings.view(f"S{LENGTH}").ravel(), return_inverse=True)
    order = np.lexsort((owner[which], kind))
    chosen = order[np.flatnonzero(np.diff(kind[order], prepend=-1))]
    least = chosen[kind]
    later = owner[which] > owner[which[least]]
    bits = np.where(later, np.uint32(1) << (start - at[which] + STARTS - 1).astype(np.uint32), np.uint32(0))
    place = (start - offset[which] + STARTS - 1).astype(np.int32)
    same = np.flatnonzero(~later & (least != np.arange(len(which))))
    links = np.empty(len(same), LINK)
    links["keys"], links["place"] = keys[which[same]], place[same]
    links["to"]["keys"], links["to"]["place"] = keys[which[least[same]]], place[least[same]]
    code = (strings[chosen] * _powers(_BASE, LENGTH)).sum(axis=1, dtype=np.uint64) * _MIX
    none = np.zeros(len(chosen), np.int8)
    context = np.pad(strings[chosen], ((0, 0), (0, CONTEXT - LENGTH)))
    columns = {"keys": keys[which[chosen]], "place": place[chosen], "owner": owner[which[chosen]], "first": none, "last": none, "context": context}
    return code, columns, np.bitwise_or.reduceat(bits, begin), links


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept``
    holds the remaining bytes."""
    spark = with_workers(documents.sparkSession)
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    text_groups, anchor_groups = 1 + total // TEXT_GROUP, 1 + total // ANCHOR_GROUP
    last_id = (1 << 63) - 1
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    keyed = keyed.withColumn("texts", F.pmod("key", F.lit(text_groups)))

    binary = ("keys", "place", "owner", "first", "last", "context")
    around_kind = pa.schema([("anchors", pa.int64()), *((c, pa.binary()) for c in binary), ("texts", pa.int64()), ("starts", pa.binary()), ("links", pa.binary())])
    match_kind = pa.schema([("texts", pa.int64()), *((c, pa.binary()) for c in ("keys", "place", "starts", "n_links", "links"))])

    def find(texts: pa.Table) -> pa.Table:
        keys, row, number, holder = texts["key"].to_numpy(), 0, [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for data, offsets in utf8_pieces(texts["text"].combine_chunks()):
            text, _, gram, _, _ = anchors(data, offsets)
            number.append(_numbered(*_split_hash(gram, anchor_groups)))
            holder.append(keys[row + text])
            row += len(offsets) - 1
        number, holder = np.concatenate(number), np.concatenate(holder)
        order = np.argsort(number, kind="stable")
        number, holder = number[order], holder[order]
        run = np.flatnonzero(np.append(True, number[1:] != number[:-1])) if len(number) else np.empty(0, int)
        count = np.diff(np.append(run, len(number))).astype(np.int32)
        if len(run):  # negative: in a single text
            count = np.where(np.minimum.reduceat(holder, run) < np.maximum.reduceat(holder, run), count, -count)
        rows = _packed((number[run] >> np.uint64(32)).astype(np.int64), {"gram": number[run].astype(np.uint32), "count": count}, ["anchors"])
        return pa.Table.from_batches([rows]).append_column("texts", pa.array([texts["texts"][0].as_py()] * rows.num_rows, pa.int64()))

    def share(table: pa.Table) -> pa.Table:
        gram, count = _joined(table, "gram", np.uint32), _joined(table, "count", np.int32)
        group = np.repeat(table["texts"].to_numpy(), [len(g) // 4 for g in table["gram"].to_pylist()])
        order = np.argsort(gram, kind="stable")
        gram, count, group = gram[order], count[order], group[order]
        run = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        size = np.diff(np.append(run, len(gram)))
        several = np.repeat((size > 1) | (count[run] > 0), size)
        frequent = np.repeat(np.add.reduceat(np.abs(count).astype(np.int64), run) >= FREQUENT, size)
        rows = _packed(group[several], {"gram": gram[several], "frequent": frequent[several]}, ["texts"])
        return pa.Table.from_batches([rows]).append_column("anchors", pa.array([table["anchors"][0].as_py()] * rows.num_rows, pa.int64()))

    def surround(texts: pa.Table, shared: pa.Table) -> pa.Table:
        keys, ids = texts["key"].to_numpy(), texts["doc_id"].fill_null(last_id).to_numpy()
        groups = np.repeat(shared["anchors"].to_numpy(), [len(g) // 4 for g in shared["gram"].to_pylist()])
        wanted = _numbered(groups, _joined(shared, "gram", np.uint32))
        frequent = wanted[_joined(shared, "frequent", bool)]
        row, out = 0, []

        def add(group: np.ndarray, columns: dict[str, np.ndarray]) -> None:
            rows = _packed(group, columns, ["anchors"]).to_pydict()
            rows["context"] = [pa.compress(c, "zstd", asbytes=True) for c in rows["context"]]
            out.append(pa.Table.from_pydict(rows | {c: [None] * len(rows["anchors"]) for c in ("texts", "starts", "links")}, around_kind))

        for data, offsets in utf8_pieces(texts["text"].combine_chunks()) if len(wanted) else ():
            found = anchors(data, offsets)
            group, number = _split_hash(found[2], anchor_groups)
            number = _numbered(group, number)
            chosen = np.isin(number, wanted)
            often = np.isin(number, frequent) if len(frequent) else np.zeros(len(number), bool)
            rare, often = np.flatnonzero(chosen & ~often), np.flatnonzero(often)
            for part in (rare[i : i + SLICE] for i in range(0, len(rare), SLICE)):
                text, at, _, first, last = (x[part] for x in found)
                begin = at - (STARTS - 1)
                add(group[part], {
                    "keys": keys[row + text],
                    "place": (at - offsets[text]).astype(np.int32),
                    "owner": ids[row + text],
                    "first": (first - begin).astype(np.int8),
                    "last": (last - begin).astype(np.int8),
                    "context": _contexts(data, at, first, last),
                })
            for part in (often[i : i + SLICE // 8] for i in range(0, len(often), SLICE // 8)):
                text, at, _, first, last = (x[part] for x in found)
                code, columns, starts, links = deal_out(data, at, first, last, ids[row + text], keys[row + text], offsets[text])
                add((code >> np.uint64(32)).astype(np.int64) % anchor_groups, columns)
                hit, own = np.flatnonzero(starts), texts["texts"][0].as_py()
                settled = {"keys": keys[row + text][hit], "place": (at - offsets[text])[hit].astype(np.int32), "starts": starts[hit]}
                settled = {c: [v.tobytes()] for c, v in settled.items()} | {"links": [pa.compress(links.tobytes(), "zstd", asbytes=True)]}
                settled |= {"anchors": [own % anchor_groups], "texts": [own], "owner": [len(links).to_bytes(8, "little")]}
                settled |= {c: [None] for c in ("first", "last", "context")}
                out.append(pa.Table.from_pydict(settled, around_kind))
            row += len(offsets) - 1
        return pa.concat_tables(out) if out else around_kind.empty_table()

    def match(table: pa.Table) -> pa.Table:
        settled = table.filter(pc.is_valid(table["links"])).select(["texts", "keys", "place", "starts", "owner", "links"]).rename_columns(match_kind.names)
        table = table.filter(pc.is_null(table["links"]))
        keys = _joined(table, "keys", np.int64)
        sizes = [len(k) // 8 * CONTEXT for k in table["keys"].to_pylist()]
        context = b"".join(pa.decompress(c, n, "zstd", asbytes=True) for c, n in zip(table["context"].to_pylist(), sizes))
        starts = earlier_starts(
            np.frombuffer(context, np.uint8).reshape(-1, CONTEXT), _joined(table, "first", np.int8), _joined(table, "last", np.int8), _joined(table, "owner", np.int64)
        )
        hit = np.flatnonzero(starts)
        columns = {"keys": keys[hit], "place": _joined(table, "place", np.int32)[hit], "starts": starts[hit]}
        rows = _packed(keys[hit] % text_groups, columns, ["texts"]).to_pydict()
        rows |= {c: [None] * len(rows["texts"]) for c in ("n_links", "links")}
        return pa.concat_tables([settled.cast(match_kind), pa.Table.from_pydict(rows, match_kind)])

    def cut(texts: pa.Table, matches: pa.Table) -> pa.Table:
        keys, place, starts = _joined(matches, "keys", np.int64), _joined(matches, "place", np.int32), _joined(matches, "starts", np.uint32)
        packed = [(n, c) for n, c in zip(matches["n_links"].to_pylist(), matches["links"].to_pylist()) if c is not None]
        if packed:
            links = np.frombuffer(b"".join(pa.decompress(c, int.from_bytes(n, "little") * LINK.itemsize, "zstd", asbytes=True) for n, c in packed), LINK)
            direct = np.empty(len(keys), LINK["to"])
            direct["keys"], direct["place"] = keys, place
            links = links[np.isin(np.ascontiguousarray(links["to"]).view("S12"), direct[starts & np.uint32(1) == 1].view("S12"))]
            keys, place = np.append(keys, links["keys"]), np.append(place, links["place"])
            starts = np.append(starts, np.ones(len(links), np.uint32))
        order = np.argsort(keys, kind="stable")
        keys, place, starts = keys[order], place[order], starts[order]
        rows = []
        for doc_id, key, text in zip(*(texts[c].to_pylist() for c in ("doc_id", "key", "text"))):
            data = np.frombuffer(text.encode(), np.uint8)
            a, b = np.searchsorted(keys, key), np.searchsorted(keys, key, "right")
            change = np.zeros(len(data) + 1, np.int64)
            for start in range(STARTS):
                begin = place[a:b][(starts[a:b] >> np.uint32(start)) & np.uint32(1) == 1] - (STARTS - 1) + start
                np.add.at(change, begin, 1)
                np.add.at(change, begin + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = keyed.groupBy("texts").applyInArrow(find, "anchors long, gram binary, count binary, texts long")
    shared = found.groupBy("anchors").applyInArrow(share, "texts long, gram binary, frequent binary, anchors long")
    around = keyed.groupBy("texts").cogroup(shared.groupBy("texts")).applyInArrow(
        surround, "anchors long, keys binary, place binary, owner binary, first binary, last binary, context binary, texts long, starts binary, links binary"
    )
    matches = around.groupBy("anchors").applyInArrow(match, "texts long, keys binary, place binary, starts binary, n_links binary, links binary")
    return keyed.groupBy("texts").cogroup(matches.groupBy("texts")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
