"""Communities of messenger users: connected, complete, and mostly writing among themselves."""

from __future__ import annotations

from collections import Counter

import pytest

from dailypulse import jobs
from dailypulse.operators.communities import messenger_communities

SCHEMA = "user_id long, receiver_id long"


def check(messages, rows) -> float:
    """Every user once, named by the smallest member, members connected; returns the modularity."""
    used = [(a, b) for a, b in messages if a is not None and b is not None and a != b]
    found = {r.user_id: r.community for r in rows}
    assert len(found) == len(rows)
    assert set(found) == {user for pair in used for user in pair}
    root = {user: user for user in found}

    def top(user):
        while root[user] != user:
            root[user] = root[root[user]]
            user = root[user]
        return user

    for a, b in used:
        if found[a] == found[b]:
            low, high = sorted([top(a), top(b)])
            root[high] = low
    assert {user: top(user) for user in found} == found
    inside = sum(found[a] == found[b] for a, b in used)
    ends = Counter(found[user] for pair in used for user in pair)
    m = len(used)
    return inside / m - sum((n / (2 * m)) ** 2 for n in ends.values())


def test_two_circles_with_one_link(spark):
    circles = [(a, b) for low in (1, 11) for a in range(low, low + 5) for b in range(low, low + 5)]
    messages = [*circles, (1, 11), (None, 3), (99, None), (98, 98)]
    rows = messenger_communities(spark.createDataFrame(messages, SCHEMA)).collect()
    assert check(messages, rows) > 0.4
    assert {r.community for r in rows} == {1, 11}


def test_an_account_that_everyone_writes_to(spark):
    messages = [(user, 0) for user in range(1, 200)]
    check(messages, messenger_communities(spark.createDataFrame(messages, SCHEMA)).collect())


def test_no_messages_to_others(spark):
    assert messenger_communities(spark.createDataFrame([(1, 1), (None, 2)], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder, least", [("sf001", 0.6), ("odd_dir", 0.0)])
def test_modularity_of_the_log(spark, request, folder, least):
    data = request.getfixturevalue(folder)
    log = jobs.read_messages(spark, data).select("user_id", "receiver_id").collect()
    assert check([tuple(r) for r in log], jobs.messenger_communities(spark, data).collect()) >= least
