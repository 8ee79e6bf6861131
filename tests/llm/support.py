"""Synthetic test corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from nightledger.operators.rows import create_small_df

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "address",
    "findings",
    "spans",
    "size",
    "mix",
    "rank",
    "a.b",
    "x y",
    "Number",
)


def documents(spark, rows):
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_random_text(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_docs(seed, count=60):
    """Generate documents with random IDs from shared passages, runs, cycles and unusual whitespace."""
    rng = random.Random(seed)
    passages = [generate_random_text(rng, rng.randint(3, 70)) for _ in range(12)]
    passages += ["a " * 50, "a " * 36 + "b " * 20, "a b " * 30, "x y z " * 15]
    passages += ["é" * 60, "😀ü " * 40]

    def generate_fragment():
        passage = rng.choice(passages)
        start = rng.randrange(len(passage) // 2 + 1)
        random_text = generate_random_text(
            rng, rng.randint(1, 50), rng.choice([2, 5000])
        )
        return rng.choice([passage, passage[start:], random_text])

    separators = [" ", "\n", "\t ", "\r\n", "\x0b", "\xa0", "\0", ""]
    texts = [
        rng.choice(separators).join(
            generate_fragment() for _ in range(rng.randint(1, 5))
        )
        for _ in range(count)
    ]
    texts += [None, "", " \n", "short", texts[0], texts[0]]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_remove_repeated_passages(rows, width):
    """Map each document ID to its word count and the words not covered by a repeated n-gram."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}

    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(
        ngram for words in words_by_doc.values() for ngram in get_ngrams(words)
    )
    results = {}
    for doc_id, words in words_by_doc.items():
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed_indices = {i + offset for i in starts for offset in range(width)}
        results[doc_id] = len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return results


def reference_remove_earlier_strings(rows, width):
    """Map each document ID to its retained bytes and removed spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removed_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + width] = b"\1" * width
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = retained_bytes, [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ]
    return results


def reference_near_duplicate_components(rows, threshold_pct=75):
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[i : i + 5]) for i in starts}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(component))
        for doc_id, component in components.items()
    }
