"""Small documents made up for the tests, with odd ones among them."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("score", T.DoubleType())])  # a column that operators add themselves


def rows(seed=1, n=60):
    draw = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sa", "vo", "x")]
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([3, 12, 40]))) for _ in range(n)]
    texts += [None, "", " \t\n", texts[0], texts[0].replace(" ", "\n "), texts[1] + " extra", "?!", "één \x1c²", "Z" * 9000,
              " ".join(words * 300)]
    base = [w for w in texts[2].split()] + [str(i) for i in range(40)]
    for i in range(12):  # near copies with single words changed
        copy = list(base)
        copy[i % len(copy)] = "changed"
        texts.append(" ".join(copy))
    return [(i * 3, t, draw.choice(["aa", "bb", None]), draw.choice(["s0", "s0", "s1"]), 1.0) for i, t in enumerate(texts)]
