"""Near-duplicate texts by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import materialize, sum_by_text, with_text_columns
from chatcost.llm.components import connected_components

BITS = 64


def simhash(texts: pa.Array, shingle_words: int = 4, seed: int = 42) -> np.ndarray:
    """Signed 64-bit fingerprints. A bit is set if over half of the text's shingle hashes have it.

    Shingles are runs of ``shingle_words`` lower-cased words joined by one space;
    a shorter text is one shingle; a text without words has fingerprint 0.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    joined = pc.binary_join(lists, " ")
    raw = b" ".join(joined.cast(pa.binary()).to_pylist())
    sizes = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    begin = np.cumsum(sizes + 1) - sizes - 1
    gaps = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(raw)]])
    first = np.searchsorted(starts, begin)
    words = np.where(sizes > 0, pc.list_value_length(lists).to_numpy(zero_copy_only=False), 0)
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], shingles)
    last = at + np.repeat(np.minimum(words, shingle_words) - 1, shingles)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip(starts[at].tolist(), ends[last].tolist())),
                         np.uint64, len(at))
    counts = np.zeros((len(texts), BITS))
    step = 1 << 17
    row = np.repeat(np.arange(len(texts)), shingles)
    for i in range(0, len(hashes), step):  # bits take 64 bytes a shingle: a bounded number at a time
        part = hashes[i:i + step]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        r0, r1 = row[i], row[i + len(part) - 1]
        inner = np.clip(offsets[r0:r1 + 2] - i, 0, len(part))
        counts[r0:r1 + 1] += sum_by_text(bits, inner)
    packed = np.packbits(counts * 2 > shingles[:, None], axis=1, bitorder="little")
    return packed.view(np.int64).ravel()


def linked_roots(values: list[int], radius: int) -> list[int]:
    """For each distinct value, the index of its group's first value; links join values ``radius`` bits apart at most.

    The values enter a BK-tree one by one: children hang on edges named by their
    Hamming distance to the parent, and a search follows only edges within the
    radius. It also skips a subtree whose values all belong to the searching
    value's group already, so a dense cluster doesn't cost a visit for each pair.
    """
    group = list(range(len(values)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    children: list[dict[int, int]] = [{} for _ in values]
    uniform = list(range(len(values)))  # a member of the one group below a node, or -1 for several groups
    for i in range(1, len(values)):
        x, stack = values[i], [0]
        while stack:
            j = stack.pop()
            if uniform[j] >= 0 and find(uniform[j]) == find(i):
                continue
            d = (x ^ values[j]).bit_count()
            if d <= radius:
                p, q = find(i), find(j)
                group[max(p, q)] = min(p, q)
            stack.extend(c for edge, c in children[j].items() if d - radius <= edge <= d + radius)
        j = 0
        while True:
            if uniform[j] >= 0 and find(uniform[j]) != find(i):
                uniform[j] = -1
            d = (x ^ values[j]).bit_count()
            if d not in children[j]:
                children[j][d] = i
                break
            j = children[j][d]
    return [find(i) for i in range(len(values))]


def _shard_keys(fingerprint: Column, radius: int, shared: int) -> list[Column]:
    """Keys of which two fingerprints within the radius share one: ``shared`` of ``radius + shared`` bit bands."""
    bands = radius + shared
    edges = [round(i * BITS / bands) for i in range(bands + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(bands), shared)):
        key = F.lit(n).cast("long")
        for b in chosen:
            width = edges[b + 1] - edges[b]
            part = F.shiftrightunsigned(fingerprint, edges[b]).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(key)
    return keys


def fingerprint_links(fingerprints: DataFrame, radius: int = 4, shared: int = 2, max_tree: int = 50_000) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``radius`` bits, directly or in steps.

    Two values within the radius agree on at least ``shared`` of ``radius + shared``
    bit bands. Each choice of bands deals the values into shards, and
    a BK-tree links the values of one shard. A shard of more than ``max_tree``
    values is linked without a tree: two values within the radius have some value half
    a radius from both, so each value is grouped with all values that near. The radius is even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*_shard_keys(F.col("fingerprint"), radius, shared))).alias("shard"))
    large = materialize(keyed.groupBy("shard").count().where(F.col("count") > max_tree).select("shard"), "large-shards")
    has_large = not large.isEmpty()
    in_trees = keyed.join(large, "shard", "left_anti") if has_large else keyed
    dealt = in_trees.select("fingerprint", "shard").repartition("shard").sortWithinPartitions("shard", "fingerprint")

    def link(batches):
        shard, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):  # None: the end, where the last shard is whole
            if batch is not None:
                value = np.concatenate([value, batch.column(0).to_numpy()])
                shard = np.concatenate([shard, batch.column(1).to_numpy()])
                whole = int(np.searchsorted(shard == shard[-1], True)) if len(shard) else 0
            else:
                whole = len(shard)
            if not whole:
                continue
            cut = np.concatenate([[0], np.flatnonzero(np.diff(shard[:whole])) + 1, [whole]])
            many = np.flatnonzero(np.diff(cut) > 1)
            a, b = [], []
            for s, e in zip(cut[many].tolist(), cut[many + 1].tolist()):
                members = value[s:e].tolist()
                roots = linked_roots([m & (1 << BITS) - 1 for m in members], radius)
                for m, r in zip(members, roots):
                    if members[r] != m:
                        a.append(m)
                        b.append(members[r])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
            shard, value = shard[whole:], value[whole:]

    links = dealt.mapInArrow(link, "a long, b long")
    if has_large:
        links = links.union(_links_by_neighbourhood(keyed.join(large, "shard", "left_semi").select("fingerprint").distinct(), radius))
    return links


def _links_by_neighbourhood(values: DataFrame, radius: int) -> DataFrame:
    """Links between values that have a common value at most half the radius away from both."""
    masks = [0]
    for n in range(1, radius // 2 + 1):
        masks += [sum(1 << b for b in bits) for bits in combinations(range(BITS), n)]
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]
    table = values.sparkSession.createDataFrame([(signed,)], "masks array<long>")
    near = values.join(F.broadcast(table)).select("fingerprint", F.explode("masks").alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("middle"))
    roots = near.groupBy("middle").agg(F.min("fingerprint").alias("root"), F.max("fingerprint").alias("top")).where("root < top")
    return near.join(roots, "middle").where("fingerprint > root").select(F.col("fingerprint").alias("a"), F.col("root").alias("b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, max_tree: int = 50_000) -> DataFrame:
    """One row for each document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in ``radius`` bits at most are linked, and
    component_id is the smallest doc_id that links reach. Null and empty texts
    have fingerprint 0 and are linked like others. Repeated rows give repeated
    rows. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, radius, max_tree).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle_words: int, radius: int, max_tree: int = 50_000) -> DataFrame:
    """Each document's doc_id, fingerprint, root (a fingerprint that stands for its group) and component_id."""
    hashed = with_text_columns(docs.select("doc_id", "text"), "fingerprint long",
                               lambda texts: [pa.array(simhash(texts, shingle_words))]).select("doc_id", "fingerprint")
    hashed = materialize(hashed, "fingerprints")
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius, max_tree=max_tree))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    by_print = materialize(placed.join(smallest, "root").select("fingerprint", "root", "component_id"), "components")
    return hashed.join(by_print, "fingerprint").select("doc_id", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each group of :func:`simhash_groups`, with all columns of ``docs``.

    If rows of a group share that id, one of them stays. Different texts under one doc_id are in different
    groups, so each group keeps its own. Rows without a doc_id all stay.
    """
    groups = materialize(_grouped(docs, shingle_words, radius), "groups")
    gone = materialize(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(groups.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    chosen = groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi").groupBy("doc_id", "root").agg(
        F.min("fingerprint").alias("fingerprint of text")).drop("root")
    again = with_text_columns(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns), "`fingerprint of text` long",
                              lambda texts: [pa.array(simhash(texts, shingle_words))])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        again.join(chosen, ["doc_id", "fingerprint of text"], "left_semi").dropDuplicates(["doc_id", "fingerprint of text"]).select(*docs.columns))
