"""Brute-force reference implementations used to verify the operators."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations, compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
from xxhash import xxh64_intdigest

UINT64_MASK = (1 << 64) - 1


def compute_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(hashes, max_distance):
    return [
        pair
        for pair in combinations(hashes, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
    ]


def assign_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [to_signed_int64(compute_simhash(text)) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )

    def get_min_doc_id(value: int) -> int | None:
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[value] and doc_id is not None
        )
        return min(ids, default=None)

    return [
        (doc_id, value, get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def remove_repeated_spans(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = np.ones(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                keep_mask[i : i + min_length] = False
        n_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        results.append((doc_id, len(text), n_spans, bytes(compress(text, keep_mask))))
    return results


def pieces(
    rows: list[tuple], tokenize: Callable[[str | None], list[int]], capacity: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = tokenize(text)
        for chunk_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return chunks


def check_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, then return the sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(
        packed_rows, key=lambda chunk: (chunk.offset, chunk.length or 0)
    ):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length or 0
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_clusters(
    rows: list[tuple], n_clusters: int = 16, dimensions: int = 64
) -> list[tuple]:
    def is_valid(vector: list | None) -> bool:
        return len(vector or []) == dimensions and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def find_nearest_centroids() -> list[tuple[int, int]]:
        sq_dists = [
            [
                sum((x - y) ** 2 for x, y in zip(vector, centroid))
                for centroid in centroids
            ]
            for vector in vectors
        ]
        return [(row.index(min(row)), min(row)) for row in sq_dists]

    def to_long_or_none(value: int) -> int | None:
        return value if value < 2**63 else None

    valid_rows = [row for row in rows if is_valid(row[1])]
    valid_rows.sort(key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1]))
    vectors = [[math.floor(64 * x) for x in vector] for _, vector in valid_rows]
    centroids = vectors[:n_clusters]
    for _ in range(3):
        assignments = find_nearest_centroids()
        for cluster_id in {cluster_id for cluster_id, _ in assignments}:
            members = [
                vector
                for vector, (assigned_id, _) in zip(vectors, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments, inertias = find_nearest_centroids(), Counter()
    for cluster_id, distance in assignments:
        inertias[cluster_id] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (
            vec_id,
            cluster_id,
            *map(to_long_or_none, (distance, inertias[cluster_id], inertias.total())),
            digests[cluster_id],
        )
        for (vec_id, _), (cluster_id, distance) in zip(valid_rows, assignments)
    ]


def find_min_cost_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """Return the optimal (cost, audit, messages) for (role, text, fault) turns using backward dynamic programming."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = dict.fromkeys(["", "a"], (0, "", ()))

    def get_candidates(state: str, edits: list[tuple]) -> list[tuple]:
        allowed = (
            edit
            for edit in edits
            if edit[2][:1] in set(transitions[state]) & best.keys()
        )
        return [
            (
                cost + best[role[0]][0],
                op + best[role[0]][1],
                ((role, text), *best[role[0]][2]),
            )
            for op, cost, role, text in allowed
        ]

    def relax_insertions() -> dict:
        insertions = [("I", 2, "user", ""), ("I", 2, "assistant", "")]
        by_state = {
            state: [
                *get_candidates(state, insertions),
                *filter(None, [best.get(state)]),
            ]
            for state in transitions
        }
        return {
            state: min(candidates)
            for state, candidates in by_state.items()
            if candidates
        }

    for turn in [None, *reversed(turns)]:
        if turn:
            role, text, fault = turn
            penalty = fault == "truncated"
            edits = [
                ("K", penalty, role, text),
                ("R", 2 + penalty, "user", text),
                ("R", 2 + penalty, "assistant", text),
            ]
            edits = [] if fault in ("blank", "duplicate") else edits
            deletions = {
                state: (3 + cost, "D" + audit, messages)
                for state, (cost, audit, messages) in best.items()
            }
            best = {
                state: min([deletions[state], *get_candidates(state, edits)])
                for state in transitions
            }
        for _ in range(3):
            best = relax_insertions()
    return best[""]


def repair_conversation(rows: list[tuple]) -> tuple:
    """Repair one conversation's (turn, role, text) rows. Return five defect counts, the cost, audit and messages."""
    sorted_rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns, seen = [], set()
    for *_, role, text in sorted_rows:
        stripped = text.strip(" \t\n\v\f\r")
        faults = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        turns.append((role, text, next(filter(faults.get, faults), "")))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    counts = Counter(fault for *_, fault in turns)
    return (
        n_gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        n_illegal,
        *find_min_cost_repair(turns),
    )


def build_repair_reports(rows: list[tuple], conv_ids) -> list[tuple]:
    repairs = {
        conv_id: repair_conversation([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in conv_ids
    }
    return [
        (conv_id, *repair[:-1], sha256("\n".join(map(":".join, repair[-1]))))
        for conv_id, repair in repairs.items()
    ]


def remove_duplicate_passages(
    rows: list[tuple], n_bytes: int, n_words: int, spare_first: bool
) -> list[tuple]:
    """Remove duplicate passages from ordered rows with distinct ids.

    Each suffix is checked using its longest match with any other suffix, or any earlier one if ``spare_first`` is set.
    """
    texts = [text.encode() for _, text in rows]
    suffixes_by_prefix = defaultdict(list)
    keep_masks = [np.ones(len(text), bool) for text in texts]
    for doc_index, text in enumerate(texts):
        for pos in range(len(text)):
            suffixes_by_prefix[text[pos : pos + 2 * n_words - 1]].append(
                (doc_index, pos, text[pos : pos + n_bytes])
            )
    for suffixes in suffixes_by_prefix.values():
        for i, (doc_index, pos, suffix) in enumerate(suffixes):
            candidates = {
                other
                for *_, other in suffixes[:i]
                + ([] if spare_first else suffixes[i + 1 :])
            }
            match = max(
                (commonprefix([suffix, other]) for other in candidates), default=b""
            )
            if len(match) == n_bytes or len(match.split()) >= n_words:
                keep_masks[doc_index][pos : pos + len(match)] = False
    masked = [
        np.where(mask, np.frombuffer(text, np.uint8), np.uint8(0xFF)).tobytes()
        for text, mask in zip(texts, keep_masks)
    ]
    return [
        (row[0], text)
        for row, data in zip(rows, masked)
        if (text := data.decode(errors="ignore")) or not data
    ]


def plain_features(text: str) -> list[float]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
        *string.punctuation,
    ]
    class_counts = [sum(map(text.count, char_class)) for char_class in char_classes]
    repeat_counts = np.zeros(4)
    for window in (words[i : i + 200] for i in range(0, len(words), 200)):
        bigrams = list(pairwise(window))
        dup_counts = (
            sum(item in items[:i] for i, item in enumerate(items))
            for items in (window, bigrams)
        )
        repeat_counts += [
            *dup_counts,
            sum(prev == curr for prev, curr in bigrams),
            max(map(window.count, window)) - 1,
        ]
    class_ratios = [
        count / len(data) for count in (len(data) - sum(class_counts), *class_counts)
    ]
    return [
        *class_ratios,
        *repeat_counts / len(words),
        1 - len(set(lines)) / len(lines),
        1 / len(words),
    ]


def compute_quality_scores(texts: list[str], is_trusted: list[bool]) -> np.ndarray:
    """Score texts with a positive-unlabelled model fitted by gradient descent. Every text must contain a word."""
    features = np.array(list(map(plain_features, texts)))
    inputs = np.column_stack(
        [
            (features - features.mean(0)) / np.maximum(features.std(0), 0.02),
            np.ones(len(texts)),
        ]
    )
    all_weights = np.full(len(inputs), 1 / len(inputs))
    trusted_weights = np.array(is_trusted) / sum(is_trusted)

    def fit_predict(
        gradient_fn: Callable[[np.ndarray], np.ndarray], weight_decay: float
    ) -> np.ndarray:
        coefficients = velocity = np.zeros(inputs.shape[1])
        for _ in range(20_000):
            scores = 1 / (1 + np.exp(-inputs @ coefficients))
            velocity = (
                0.9 * velocity
                + gradient_fn(scores) @ inputs
                + weight_decay * np.append(coefficients[:-1], 0)
            )
            coefficients = coefficients - 0.1 * velocity
        return scores

    initial_scores = fit_predict(
        lambda scores: trusted_weights * (scores - 1) + all_weights * scores, 0.1
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * count))
        for count in (len(inputs), sum(is_trusted))
    )
    bins = np.floor(1_000 * (1 - initial_scores))
    tail_masses = [
        (all_weights @ (bins <= cutoff), trusted_weights @ (bins <= cutoff))
        for cutoff in set(bins[is_trusted])
    ]
    prior = 0.95 * min(
        1,
        np.divide(
            *min(tail_masses, key=lambda mass: (mass[0] + error_bound) / mass[1])
        ),
    )

    def compute_nnpu_gradient(scores: np.ndarray) -> np.ndarray:
        neg_weights = all_weights - prior * trusted_weights
        return prior * trusted_weights * (scores - 1) + (
            neg_weights @ scores > 0
        ) * neg_weights * scores * (1 - scores)

    return fit_predict(compute_nnpu_gradient, 1e-3)


def compute_line_quality(text: str | None, phrases: tuple[str, ...]) -> tuple:
    """Return five text counts, two filter flags, failed line counts per rule, the loss and the cleaned text's MD5."""

    def split_words(value: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", value)

    def get_failed_rule(line: str) -> str | None:
        tokens = split_words(line)
        normalized = line.strip().lower()
        n_separators = len(re.findall(r" [|>»›•·/] ", line))
        n_matched_chars = sum(
            len(match)
            for pattern in (*phrases, r"(?:©|\(c\)) ?\d{4}")
            for match in re.findall(pattern, normalized)
        )
        if n_separators >= 2 and n_separators > 0.2 * len(tokens):
            return "navigation"
        if (
            n_matched_chars > 0.05 * len(normalized)
            or 0 < len(tokens) <= 8
            and line_counts[normalized] > 1
        ):
            return "boilerplate"
        has_terminator = any(
            re.search(r"""[.!?…:;。！？؟।]["'”’»)\]]?$""", word) for word in tokens[-2:]
        )
        is_noisy = len(re.findall(r"[!?#*$%&=~^+_<>]{2,}", line)) > 0.3 * len(tokens)
        return "punctuation" if is_noisy or tokens and not has_terminator else None

    text = text or ""
    words, lines = split_words(text), text.split("\n")
    line_counts = Counter(line.strip().lower() for line in lines)
    ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {
        i + n
        for i in range(len(words) - 4)
        if ngram_counts[tuple(words[i : i + 5])] > 1
        for n in range(5)
    }
    n_dup_lines = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        n_dup_lines,
        len(repeated),
    )
    failures = list(map(get_failed_rule, lines))
    clean_lines = [
        line for line, failed_rule in zip(lines, failures) if not failed_rule
    ]
    loss = 1 - len("".join(clean_lines)) / len("".join(lines)) if any(lines) else 0.0
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    failure_counts = map(failures.count, ("navigation", "boilerplate", "punctuation"))
    digest = hashlib.md5("\n".join(clean_lines).encode()).hexdigest()
    return (
        *counts,
        base_failed,
        not base_failed and loss <= 0.5,
        *failure_counts,
        loss,
        digest,
    )


def compute_hilbert_index(cell: list[int], bits: int) -> int:
    for bit in range(bits - 1, 0, -1):
        mask = (1 << bit) - 1
        for axis in range(len(cell)):
            if cell[axis] >> bit & 1:
                cell[0] ^= mask
            else:
                cell[0], cell[axis] = (
                    cell[0] & ~mask | cell[axis] & mask,
                    cell[axis] & ~mask | cell[0] & mask,
                )
    gray_code = [
        coordinate >> bit & 1 for bit in reversed(range(bits)) for coordinate in cell
    ]
    return int(
        "".join(str(sum(gray_code[: i + 1]) % 2) for i in range(len(gray_code))), 2
    )


def assign_hilbert_shards(docs: list[dict], n_shards: int) -> list[tuple]:
    contents = [(doc["text"] or "").encode() for doc in docs]
    points = [
        (doc["lang"], doc["source"], len(content) + 16)
        for doc, content in zip(docs, contents)
    ]
    columns = [
        sorted(value for value in column if value is not None)
        for column in zip(*points)
    ]

    def get_rank_bucket(value: object, column: list) -> int:
        return (
            0
            if value is None
            else (2 * column.index(value) + column.count(value)) * 128 // len(column)
        )

    indexes = [
        compute_hilbert_index(list(map(get_rank_bucket, point, columns)), 8)
        for point in points
    ]
    sorted_docs = sorted(zip(indexes, (doc["doc_id"] for doc in docs), contents))
    shards = [rank * n_shards // len(docs) for rank in range(len(docs))]
    return [
        (
            doc_id,
            len(content) + 16,
            zlib.crc32(content),
            "rows",
            shard,
            rank - shards.index(shard),
            None,
            index,
        )
        for rank, (shard, (index, doc_id, content)) in enumerate(
            zip(shards, sorted_docs)
        )
    ]
