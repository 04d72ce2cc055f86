import hashlib
import random

from starmart.llm import conversation_tree as tree

TURNS = "conv_id long, turn long, role string, text string, depth string"  # the last one only clashes


def brute_force(conversations):
    """Every node of ``{conv_id: [(role, text), ...]}`` straight from the definition."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                  sum(len(p) == len(path) + 1 for p in below), sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def built(spark, rows, named=None):
    found = tree.prefix_tree(spark.createDataFrame(rows, TURNS), named and spark.createDataFrame([(i,) for i in named], "conv_id long"))
    digests = {tuple(r.node): r.ends_sha256 for r in tree.end_digests(found.ends).collect()}
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars,
             digests.get(tuple(r.node), hashlib.sha256(b"").hexdigest())) for r in found.nodes.collect()]


def test_tree_matches_brute_force(spark):
    draw = random.Random(4)
    # chat turns made up for the test, most of them shared
    conversations = {draw.randrange(10 ** draw.randint(1, 6)): [(draw.choice(["user", "assistant"]), draw.choice(["", "ab", "é🙂", "abcd"]))
                                                                for _ in range(draw.choice([0, 1, 2, 2, 3, 7]))] for _ in range(300)}
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = built(spark, rows, conversations)
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_many_equal_conversations(spark):
    """One list of ends that fills many tasks is hashed in ascending order."""
    rows = [(c, t, "user", "hello" if t else "hi", None) for c in range(25_000) for t in range(2)] + [(None, 0, "user", "nobody's", None)]
    found = {r[1]: r for r in built(spark, rows)}
    digest = hashlib.sha256(",".join(map(str, range(25_000))).encode()).hexdigest()
    assert len(found) == 3 and found[2] == (0, 2, 0, 25_000, 0, 1, 24_999 * 5, digest) and found[0][6] == 24_999 * 7


def test_nothing_and_turnless(spark):
    assert built(spark, []) == []
    assert [r[:7] for r in built(spark, [], [5, 3, 3])] == [(3, 0, None, 2, 0, 1, 0)]
