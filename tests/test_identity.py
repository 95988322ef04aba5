"""Connected groups and customer identities against a plain union of sets."""

import random

from tidemark.operators.groups import connected_groups
from tidemark.plans import customers, identity


def least_reachable(pairs):
    group = {}
    for a, b in pairs:
        ga, gb = group.setdefault(a, {a}), group.setdefault(b, {b})
        if ga is not gb:
            ga |= gb
            for member in gb:
                group[member] = ga
    return {member: min(g) for member, g in group.items()}


def test_groups_of_chains_stars_and_odd_pairs(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1120))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(7, n) for n in range(8, 40)] + [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    links = spark.createDataFrame([*pairs, *pairs[:9], (5, 5), (None, 7), (3, None)], "id long, other long")
    expected = {a: g for a, g in least_reachable(pairs).items() if a != g}
    assert {r.id: r.group_id for r in connected_groups(links).collect()} == expected


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "id long, other long")).count() == 0


def test_who_is_the_same_person(spark):
    # Made-up customers.
    rows = [
        (4, "Ann@x.org ", "Ann", "1 Way", "01"), (9, "ann@x.org", "A. Lee", "2 Way", "02"), (2, None, " a. lee", "2 way", "02"),
        (5, "", None, "3 Way", "03"), (6, " ", None, "3 Way", "03"), (7, "\u00e1nn@x.org", "Ann", "1 Way", None),
    ]
    current = spark.createDataFrame(rows, "customer_id long, email string, name string, address string, zip_code string")
    got = {r.customer_id: (r.person_id, r.group_size) for r in identity.identity_groups_from(current).collect()}
    assert got == {4: (2, 3), 9: (2, 3), 2: (2, 3), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_customers_of_the_feed(spark, medium):
    current = customers.run_customers_current(spark, medium).collect()
    seen, pairs = {}, [(r.customer_id, r.customer_id) for r in current]
    for r in current:
        for columns in identity.SAME_PERSON:
            key = tuple((r[c] or "").strip(" ").lower() for c in columns)
            if all(key):
                pairs.append((seen.setdefault((columns, key), r.customer_id), r.customer_id))
    got = identity.run_customer_identity_groups(spark, medium).collect()
    assert len(got) == len(current)
    assert {r.customer_id: r.person_id for r in got} == least_reachable(pairs)
