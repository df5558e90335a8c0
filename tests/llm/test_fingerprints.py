"""Fingerprints and their search against brute force. All texts are made up."""

import hashlib
import random

from kassa.llm import fingerprints as fp


def test_edits_and_neighbours(spark):
    rng = random.Random(2)
    rows = [(i * 3 % 101, " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(200, 400)))) for i in range(60)]
    rows += [(200, None), (201, ""), (202, "é"), (203, "漢字 x y z")]
    got = {r.doc_id: r for r in fp.edited_fingerprints(spark.createDataFrame([(*r, 1) for r in rows] + [(None, "a", 1)], "doc_id long, text string, tail int")).collect()}
    order = sorted(rows)
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        r = got[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fp.fingerprint(text).hex(), fp.fingerprint(edited).hex())
    long = [r for r in got.values() if r.n_chars > 500 and r.doc_id < 100]
    assert min(r.near_edited for r in long) > 0.5 > 0.4 > max(r.near_next for r in long)


def test_large_ids_lose_nothing(spark):
    rows = [((1 << 60) + 3 * i, f"text {i}") for i in range(400)]
    got = fp.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {(r.doc_id, r.fingerprint) for r in got} == {(i, fp.fingerprint(t).hex()) for i, t in rows} and len(got) == 400


def test_one_and_no_document(spark):
    assert fp.edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    (only,) = fp.edited_fingerprints(spark.createDataFrame([(5, "a b c d")], "doc_id long, text string")).collect()
    assert only.near_next == 1 and only.edited_sha256 == hashlib.sha256(b"a b c a").hexdigest()


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(3)
    made = []
    for _ in range(30):
        base = rng.getrandbits(256)
        made += [base]
        for flips in range(1, 13):
            made.append(base ^ sum(1 << b for b in rng.sample(range(256), flips)))
    prints = spark.createDataFrame([(f"{x:064x}",) for x in made] + [(None,)], "fingerprint string")
    want = {(f"{a:064x}", f"{b:064x}", (a ^ b).bit_count()) for a in made[:50] for b in made if (a ^ b).bit_count() <= 7}
    asked = prints.where(prints.fingerprint.isin([f"{x:064x}" for x in made[:50]]))
    for changed in (0, 1, 2):
        assert {tuple(r) for r in fp.near_fingerprints(asked, prints, 7, changed).collect()} == want


def test_wide_radius_finds_all(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(256) for _ in range(12)]
    made = [one ^ sum(1 << b for b in rng.sample(range(256), flips)) for one in base for flips in range(20, 45)]
    prints = spark.createDataFrame([(f"{x:064x}",) for x in base + made], "fingerprint string")
    asked = prints.where(prints.fingerprint.isin([f"{x:064x}" for x in base]))
    want = {(f"{a:064x}", f"{b:064x}", (a ^ b).bit_count()) for a in base for b in base + made if (a ^ b).bit_count() <= fp.RADIUS}
    assert {tuple(r) for r in fp.near_fingerprints(asked, prints).collect()} == want and len(want) == 12 * 20


def test_near_copies_are_found_with_their_distances(spark):
    rng = random.Random(4)
    rows = []
    for k in range(40):
        words = [f"w{rng.randrange(900)}" for _ in range(300)]
        rows.append((10 * k, " ".join(words)))
        for copy in range(1, 4):  # a few words changed
            for at in rng.sample(range(300), copy):
                words[at] = "other"
            rows.append((10 * k + copy, " ".join(words)))
    rows.append((10, rows[0][1]))  # an id that two texts share
    made = [(doc, fp.fingerprint(text)) for doc, text in rows]
    prints = spark.createDataFrame([(doc, one.hex()) for doc, one in made] + [(None, "0" * 64), (5, None)], "doc_id long, fingerprint string")
    got = {r.fingerprint: r for r in fp.near_documents(prints.where("doc_id % 10 = 0"), prints).collect()}
    ids = {}
    for doc, one in made:
        ids.setdefault(one, []).append(doc)

    def distance(a, b):
        return (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()
    assert set(got) == {one.hex() for doc, one in made if doc % 10 == 0}
    for one in {one for doc, one in made if doc % 10 == 0}:
        want = sorted((distance(one, other), min(docs), len(docs)) for other, docs in ids.items() if distance(one, other) <= fp.RADIUS)
        assert [tuple(x) for x in got[one.hex()].near] == want and got[one.hex()].n_near == sum(n for _, _, n in want)
    for k in range(40):
        near = {x.doc_id for x in got[made[4 * k][1].hex()].near}
        assert near >= {10 * k + copy for copy in range(4)}


def test_near_copies_are_paired_once(spark):
    rng = random.Random(7)
    base = rng.getrandbits(256)
    made = {base ^ sum(1 << b for b in rng.sample(range(256), 6)) for _ in range(60)}
    prints = spark.createDataFrame([(f"{x:064x}",) for x in made], "fingerprint string")
    found = fp.near_fingerprints(prints, prints)
    assert found.count() == len(made) ** 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "HashAggregate" not in plan[:plan.index("Join")]  # no repeated pairs to drop after the join
