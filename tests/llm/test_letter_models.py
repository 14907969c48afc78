"""The letter models of toxic and ordinary text against probabilities worked out from their definition."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa

from honeyflow.llm import toxicity as T


def _plain(texts):
    """``ratio(word)`` by recursion over strings; ``texts`` are ``(text, kind)``, with 0 for ordinary, 1 for toxic, None for others."""
    counts = defaultdict(lambda: [0, 0, 0])
    for text, kind in texts:
        for word in text.split():
            marked = f"^{word}$"
            for end in range(2, len(marked) + 1):
                for size in range(1, min(end, T.ORDER) + 1):
                    for side in {2, kind} - {None}:
                        counts[marked[end - size:end]][side] += 1
    after, before = defaultdict(set), defaultdict(set)
    for gram in counts:
        after[gram[:-1]].add(gram)
        before[gram[1:]].add(gram)

    @cache
    def n(gram, side):
        if gram[0] == "^" or (side < 2 and len(gram) == T.ORDER):
            return counts[gram][side]
        return sum(counts[longer][side] > 0 for longer in before[gram] if len(longer) > len(gram))

    @cache
    def p(gram, side):
        side = 2 if len(gram) <= T.SHARED else side
        lower = p(gram[1:], side) if len(gram) > 1 else 1e-4
        own = [n(g, side) for g in after[gram[:-1]]]
        if not sum(own):
            return lower
        taken = sum(min(x, T.CLASS_DISCOUNT) for x in own) if side < 2 else T.DISCOUNT * sum(x > 0 for x in own)
        discount = T.CLASS_DISCOUNT if side < 2 else T.DISCOUNT
        return (max((n(gram, side) if gram in counts else 0) - discount, 0) + taken * lower) / sum(own)

    def ratio(word):
        marked = f"^{word}$"
        grams = [marked[max(0, end - T.ORDER):end] for end in range(2, len(marked) + 1)]
        return sum(math.log(p(g, 1) / p(g, 0)) for g in grams)
    return ratio


def test_letter_models_equal_their_definition(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeionst") for _ in range(rng.randint(1, 9))) for _ in range(60)] + ["été", "straße"]
    texts = [(" ".join(rng.choices(words, k=12)), rng.choice([0, 0, 1, None])) for _ in range(80)]  # made-up words
    rows = spark.createDataFrame(texts, "text string, toxic int").repartition(3)
    ratios, plain = T._fit(rows.mapInArrow(T._count, T._GRAMS)), _plain(texts)
    new = [*words, "tones", "seat", "zzz", "a"]
    seen = {letter for text, _ in texts for letter in text}
    for word, got in zip(new, ratios.words(new), strict=True):
        assert np.isclose(got, plain(word), atol=1e-6) or not set(word) <= seen, word


def test_words_of_ascii_text_are_split_like_all_others():
    for text in ("".join(map(chr, range(128))), "One_two3Three\x1cfour", "", None):
        assert T.lower_words(text) == T.lower_words(f"{text or ''} é")[:-1]


def test_words_of_several_classes_are_counted_together():
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1, None, None], pa.int32()), pa.array(["ab", "ab ab", "ab", "cd"])], ["toxic", "text"])
    found = [row for table in T._count(iter([batch])) for row in table.to_pylist()]
    assert sorted((r["ordinary"], r["toxic"], r["every"]) for r in found if r["size"] == 3) == [(0, 0, 1)] * 2 + [(1, 2, 4)] * 2
