"""Small synthetic test tables with ties, missing values, duplicates and malformed text."""

import json
import random

from tests.support import at

KEYWORDS_BY_ASSIGNEE = {
    "roads": ["pothole", "asphalt", "bridge", "kerb"],
    "water": ["leak", "pipe", "pressure", "bridge"],
    "parks": ["tree", "bench", "lawn", "leak"],
}
STOP_WORDS = ["the", "the", "please", "br", "Please", "a b", "4th", "", "it's"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n",
    "12345",
    "the please the",
    "  Leak  PIPE tree \x0b",
    'pothole<BR />bench<br"/>x<br/>lawn',
    "xx a b c yy",
    "café İstanbul Kerb ЖУК 😡 ゾ",
    'he said "leak"\r\n\\ \x00 done',
    "leak tree " * 1500 + "asphalt",
]
EDGE_CASE_ASSIGNEES = [None, None, "", " ", "Roads", "water ", "ゾ", "😡"]


def ticket(
    ticket_id: int | None, text: str | None, assignee: str | None = None
) -> dict:
    return {
        "id": ticket_id,
        "description": text,
        "assignee": assignee,
        "created_at": at(days=-1),
    }


def make_message(
    message_id: int, ticket_id: int | None, description: str | None, **overrides
) -> dict:
    envelope = {"message_id": message_id, "received_at": at(hours=message_id)}
    return {**envelope, **ticket(ticket_id, description), **overrides}


def make_simple_corpus(size: int = 90, seed: int = 1) -> list[dict]:
    """Generate tickets whose assignee is mostly predictable from their keywords."""
    rng = random.Random(seed)
    assignees = rng.choices(list(KEYWORDS_BY_ASSIGNEE), [3, 2, 2], k=size)
    return [
        ticket(i, _random_description(rng, name), name)
        for i, name in enumerate(assignees)
    ]


def _random_description(rng: random.Random, assignee: str) -> str:
    filler = [
        "the",
        "please",
        "Broken",
        "near",
        "since",
        "my",
        "street!",
        "pipe",
        "tree",
    ]
    keywords = rng.choices(KEYWORDS_BY_ASSIGNEE[assignee], k=rng.randint(1, 3))
    return " ".join(keywords + rng.choices(filler, k=rng.randint(0, 4)))


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    assignees = [*KEYWORDS_BY_ASSIGNEE, *KEYWORDS_BY_ASSIGNEE, *EDGE_CASE_ASSIGNEES]

    def random_text() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(EDGE_CASE_TEXTS)
        return _random_description(rng, rng.choice(list(KEYWORDS_BY_ASSIGNEE)))

    def random_timestamp():
        """Pick a whole-day offset, give or take a microsecond, to exercise boundaries and ties."""
        day = rng.choice([0, 1, 2, 3, 7, 14, 15, 17, 30, 31, 45])
        return at(days=day, microseconds=rng.choice([0, 0, 1, -1]))

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    labeled = make_simple_corpus(60, seed)
    labeled += [
        ticket(100 + i, t, rng.choice(list(KEYWORDS_BY_ASSIGNEE)))
        for i, t in enumerate(EDGE_CASE_TEXTS)
    ]
    labeled += [
        ticket(-5 - i, random_text(), name)
        for i, name in enumerate(EDGE_CASE_ASSIGNEES)
    ]
    labeled += [ticket(2**63 - 1, None, None), ticket(-(2**63), "leak", "water")]
    for row in labeled:
        created_day = rng.choice([-400, -183, -182, -91, -30, 0, 14, 40])
        row["created_at"] = at(days=created_day)
        row["closed_at"] = rng.choice(
            [None, *(at(days=created_day, hours=h) for h in (-1, 0, 5, 5, 7.5))]
        )
    ticket_ids = [None, 1, 2, 3, *range(1000, 1040)]
    incoming = [
        make_message(
            index,
            rng.choice(ticket_ids),
            random_text(),
            received_at=random_timestamp(),
            created_at=random_timestamp(),
            reporter=rng.choice(
                [None, "", "desk", "desk", "desk", "Desk", "resident-1"]
            ),
            assignee=rng.choice(assignees),
            assignee_name=rng.choice([None, "", "Some Unit"]),
            title=rng.choice(EDGE_CASE_TEXTS[:-1]),
        )
        for index in range(120)
    ]
    incoming.append(make_message(500, 2000, "the", received_at=at(days=100)))
    updates = [
        {
            "update_id": index,
            "updated_at": random_timestamp(),
            "ticket_id": rng.choice([*ticket_ids[1:30], 4, 5, 9999]),
            "assignee": rng.choice([*assignees, "lighting"]),
            "status": rng.choice([None, "closed"]),
            "closed_at": rng.choice([None, random_timestamp(), random_timestamp()]),
        }
        for index in range(90)
    ]
    routings = [
        {
            "message_id": index,
            "sent_at": random_timestamp(),
            "ticket_id": rng.choice([None, 9999, *[row["id"]] * 10]),
            "ticket": {
                "assignee": rng.choice([row["assignee"]] * 20 + [*assignees, "ghost"])
            },
            "probability": rng.choice(
                [0.0, 0.3, 0.5, 0.7, 0.9, 0.95, 1.0, 1.0, 1.5, -0.1]
            ),
        }
        for index, row in enumerate(rng.choices(labeled, k=160))
    ]
    payloads = [
        json.dumps({"id": index, "description": random_text()}) for index in range(20)
    ]
    messages = [
        {
            "message_id": index,
            "received_at": random_timestamp(),
            "kind": "NewTicket",
            "payload": payload,
        }
        for index, payload in enumerate([*payloads, None, "{", '{"id": "x"}'])
    ]
    releases = [
        {
            "model_version": version,
            "released_at": at(days=day),
            "corpus_until": at(days=cutoff),
        }
        for version, day, cutoff in [
            (9, 0, -400),
            (1, 1, -91),
            (3, 7, 14),
            (2, 7, 0),
            (4, 30, -91),
        ]
    ]
    return {
        "labeled_tickets": labeled,
        "incoming_tickets": shuffle_with_duplicates(incoming),
        "ticket_messages": shuffle_with_duplicates(messages),
        "ticket_updates": shuffle_with_duplicates(updates),
        "past_routings": shuffle_with_duplicates(routings),
        "build_commands": [{"command_id": 1, "sent_at": at(days=1), "kind": "Build"}],
        "model_releases": releases,
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }


def make_table_sets() -> dict[str, dict[str, list[dict]]]:
    """Return the edge-case tables plus variants with progressively less training data."""
    tables = make_edge_case_tables()
    single_class = [
        ticket(3, "leak", "water"),
        ticket(6, " ", "water"),
        ticket(7, "tree", None),
    ]
    return {
        "awkward": tables,
        "one_class_one_fold": {
            **tables,
            "labeled_tickets": single_class,
            "stop_words": [],
        },
        "no_training_rows": {**tables, "labeled_tickets": single_class[2:]},
        "empty": {},
    }
