"""Test sign-up conflict resolution and clustering against sequential reference implementations."""

import random
import re
import unicodedata
from collections import defaultdict

import pytest

from lapsewatch.operators.signups import conflict_clusters, insert_in_arrival_order
from lapsewatch.queries import upkeep
from lapsewatch.sources.readers import read_table
from lapsewatch.sources.tables import SUBSCRIBER_IMPORTS, SUBSCRIBERS
from tests.support import to_multiset, make_df, run_sql, write_tables


def simulate_sequential_inserts(existing, signups):
    usernames = {username.lower() for username, _ in existing}
    emails = {email.lower() for _, email in existing}
    for row_no, username, email, *_ in sorted(signups):
        if username is None or email is None:
            yield row_no, "incomplete"
        elif username.lower() in usernames:
            yield row_no, "username_taken"
        elif email.lower() in emails:
            yield row_no, "email_taken"
        else:
            usernames.add(username.lower())
            emails.add(email.lower())
            yield row_no, "inserted"


def simulate_sequential_registrations(existing, signups):
    def normalize_keys(*values):
        for column, value in enumerate(values):
            decomposed = unicodedata.normalize("NFD", value.lower())
            yield column, "".join(
                c for c in decomposed if unicodedata.category(c) != "Mn"
            )

    id_by_key = {
        key: row[0]
        for row in sorted(existing, reverse=True)
        for key in normalize_keys(*row[1:])
    }
    last_id = max((row[0] for row in existing), default=0)
    for row_no, username, email, validts, confirmed in sorted(signups):
        is_complete = None not in (username, email) and confirmed in ("0", "1")
        is_parseable = validts is None or re.fullmatch("-?[0-9]{1,18}", validts)
        if not (
            is_complete and is_parseable and len(username) <= 32 and len(email) <= 320
        ):
            yield row_no, "bad_value", None
            continue
        username_key, email_key = normalize_keys(username, email)
        if username_key in id_by_key:
            yield row_no, "username_taken", id_by_key[username_key]
        elif email_key in id_by_key:
            yield row_no, "email_taken", id_by_key[email_key]
        else:
            id_by_key[username_key] = id_by_key[email_key] = last_id = last_id + 1
            yield row_no, "inserted", last_id


def find_connected_components(signups):
    keys_by_row, rows_by_key = {}, defaultdict(list)
    for row_no, *values in (row[:3] for row in signups):
        keys_by_row[row_no] = [
            (n, value.lower()) for n, value in enumerate(values) if value is not None
        ]
        for key in keys_by_row[row_no]:
            rows_by_key[key].append(row_no)
    visited = set()
    for root in sorted(keys_by_row):
        component, stack = set(), [] if root in visited else [root]
        while stack:
            component.add(row_no := stack.pop())
            stack += [
                neighbor
                for key in keys_by_row[row_no]
                for neighbor in rows_by_key.pop(key, [])
            ]
        visited |= component
        yield from ((row_no, root, len(component)) for row_no in component)


def generate_conflicting_signups(chain_length):
    """Generate a conflict chain in arrival order, a hot email key, and random collisions."""
    rng = random.Random(1)
    pairs = [(f"link{n // 2}", f"link{(n + 1) // 2}") for n in range(chain_length)]
    pairs += [(f"knot{rng.randrange(90)}", "nobody") for _ in range(100)]
    pairs += [
        (f"Knot{rng.randrange(60)}", f"knot{rng.randrange(60)}") for _ in range(150)
    ]
    return [
        (n, *pair, None, "0")
        for n, pair in enumerate([*pairs, (None, "link3"), (None, None)])
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_full_feed_inserts_and_clusters_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    existing = run_sql(data_dir, "SELECT username, email FROM subscribers")
    signups = run_sql(data_dir, "SELECT * FROM subscriber_imports")
    outcomes = upkeep.insert_in_arrival_order(spark, data_dir)
    assert to_multiset(outcomes) == to_multiset(
        simulate_sequential_inserts(existing, signups)
    )
    assert to_multiset(upkeep.signup_conflict_clusters(spark, data_dir)) == to_multiset(
        find_connected_components(signups)
    )


def test_inserts_match_reference_when_chain_exceeds_task_row_limit(spark):
    signups = generate_conflicting_signups(chain_length=250)
    existing_df = make_df(
        spark, SUBSCRIBERS, [(1, "KNOT5", None, False, False, False, "knot7")]
    )
    signups_df = make_df(spark, SUBSCRIBER_IMPORTS, signups)
    outcomes = insert_in_arrival_order(existing_df, signups_df, slab_rows=101)
    assert to_multiset(outcomes) == to_multiset(
        simulate_sequential_inserts([("KNOT5", "knot7")], signups)
    )


def test_graph_contraction_finds_connected_components(spark):
    signups = generate_conflicting_signups(chain_length=300)
    clusters = conflict_clusters(make_df(spark, SUBSCRIBER_IMPORTS, signups))
    assert to_multiset(clusters) == to_multiset(find_connected_components(signups))


def test_inserts_and_clusters_match_reference_with_hot_email_key(spark):
    rng = random.Random(2)
    emails = [
        f"mail{rng.randrange(4000)}" if n % 3 == 0 else "nobody" for n in range(12_000)
    ]
    signups = [
        (n, f"name{rng.randrange(9000)}", email, None, "0")
        for n, email in enumerate(emails)
    ]
    signups_df = make_df(spark, SUBSCRIBER_IMPORTS, signups)
    outcomes = insert_in_arrival_order(make_df(spark, SUBSCRIBERS, []), signups_df)
    assert to_multiset(outcomes) == to_multiset(
        simulate_sequential_inserts([], signups)
    )
    assert to_multiset(conflict_clusters(signups_df)) == to_multiset(
        find_connected_components(signups)
    )


def test_full_feed_registration_matches_reference(spark, sample_dir):
    existing = run_sql(sample_dir, "SELECT id, username, email FROM subscribers")
    signups = run_sql(sample_dir, "SELECT * FROM subscriber_imports")
    registered = upkeep.register_signups(spark, sample_dir)
    assert to_multiset(registered) == to_multiset(
        simulate_sequential_registrations(existing, signups)
    )


def test_registration_is_accent_insensitive_and_idempotent(spark, tmp_path, warehouse):
    existing = [
        (n, name, None, True, True, True, f"{n}@x")
        for n, name in [(4, "Zoe"), (7, "Zoë")]
    ]
    pairs = [
        ("ZOÉ", "a@x"),
        ("René", "Á@x"),
        ("bob", "a\u0301@x"),
        ("bob", "b@x"),
        (None, "c@x"),
    ]
    signups = [(row_no, *pair, None, "0") for row_no, pair in enumerate(pairs)]
    data_dir = write_tables(
        tmp_path / "in", {SUBSCRIBERS: existing, SUBSCRIBER_IMPORTS: signups}
    )
    outcomes = ["username_taken", "inserted", "email_taken", "inserted", "bad_value"]
    for _ in range(2):
        registered = upkeep.register_signups(spark, data_dir, output=warehouse.root)
        assert to_multiset(registered) == to_multiset(
            zip(range(5), outcomes, [4, 8, 8, 9, None])
        )

    inserted = [
        (8, "René", None, *[False] * 3, "Á@x"),
        (9, "bob", None, *[False] * 3, "b@x"),
    ]
    assert to_multiset(read_table(spark, warehouse.root, SUBSCRIBERS)) == to_multiset(
        existing + inserted
    )
    quarantined = warehouse.quarantine(SUBSCRIBER_IMPORTS).read().drop("load_id")
    assert to_multiset(quarantined) == to_multiset(
        (*signups[n], outcomes[n]) for n in (0, 2, 4)
    )
    assert to_multiset(
        upkeep.load_subscribers(spark, data_dir, ignore_accents=True)
    ) == to_multiset(existing)
