"""Random edge-case test data whose only guarantee is the source's: unique, non-null keys."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.library import LONG_AGO, NOW, Library, ago, display_key_of

# All codes and strings here are synthetic; many are deliberately malformed.
_BRANCHES = [
    "main",
    "main",
    "east",
    "west",
    "MAIN",
    "east ",
    "",
    "007",
    "a/b=c",
    "öst",
    None,
]
_MATERIALS = [*"aaaaaagijqsnG", "g ", "", None]
_STATUSES = [*"-------ttt!@+mT", "", None]
_NOTES = [
    None,
    None,
    "",
    " a, b ",
    'say "hi"',
    "x\r\ny\nz",
    "back\\",
    '\\"',
    "\t",
    "ミヌ 📚",
    "#1",
]
_NAMES = [
    "Poems",
    " poems",
    "POEMS\t",
    "Two  Words",
    "two\r\nwords",
    "Über",
    "über",
    "",
    " ",
    None,
]

_MINUTE = timedelta(minutes=1)
_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_TIMES = [
    NOW,
    ago(days=30),
    ago(days=90),
    ago(days=100),
    ago(days=365),
    datetime(2019, 9, 2),
]
_BOUNDARY_TIMES += [
    datetime(2019, month, 1, hour) for month in (4, 6, 7, 8) for hour in (0, 12)
]
_BOUNDARY_TIMES += [datetime(2019, 5, 2), datetime(2019, 7, 2), datetime(2019, 8, 25)]
# Nonexistent and ambiguous local times at New York's DST transitions.
_BOUNDARY_TIMES += [datetime(2019, 3, 10, 2, 30), datetime(2018, 11, 4, 1, 30)]

_KEYED_TABLES = (
    "hold_request",
    "record_metadata",
    "patron_record",
    "bib_record",
    "item_record",
)
_OUTCOMES = ["filled", "filled", "cancelled", "expired", "FILLED", "merged", "", None]


def build_edge_case_library(seed: int) -> Library:
    """Generate about 1,500 holds on a few records, with timestamps at and near each rule boundary."""
    rng, library = random.Random(seed), Library()
    choice = rng.choice

    def random_timestamp() -> datetime:
        if rng.random() < 0.4:
            return ago(days=rng.expovariate(1 / 60))
        return (
            choice(_BOUNDARY_TIMES)
            + choice([0, 0, 0, 10, 30]) * _MINUTE
            + choice([-1, 0, 1]) * _MICROSECOND
        )

    def sample_parents(records: list) -> list:
        return rng.choices(records, k=choice([0] + [1] * 10 + [2]))

    titles = [
        library.title(choice(_MATERIALS), choice([LONG_AGO] * 9 + [None]))
        for _ in range(60)
    ]
    titles += [library.record("b", deleted=LONG_AGO), 7, -3]
    volumes = [library.volume(*sample_parents(titles)) for _ in range(20)]
    copies = [
        library.copy(
            *sample_parents(titles[8:]),
            volume=choice([None, choice(volumes)]),
            status=choice(_STATUSES),
            suppressed=rng.random() < 0.1,
            at=choice(_BRANCHES),
            updated=random_timestamp(),
            created=choice([LONG_AGO, random_timestamp()]),
        )
        for _ in range(160)
    ]
    copies += [library.record("i", deleted=NOW), 11]
    patrons = [
        library.patron(
            choice([0, 0, 1, 196, 22, 4]),
            choice(_BRANCHES),
            expiration_date_gmt=random_timestamp(),
            block_until_date_gmt=random_timestamp(),
            activity_gmt=random_timestamp(),
            owed_amt=Decimal(rng.randint(-500, 500)) / 100,
        )
        for _ in range(120)
    ]
    orders = []
    for _ in range(50):
        locations = rng.choices(["main", "east", "multi", "MULTI"], k=rng.randint(0, 3))
        orders.append(
            library.order(
                choice(titles),
                *[(rng.randint(-2, 4), location) for location in locations],
            )
        )
    for _ in range(25):
        library.receive(choice(orders), random_timestamp())

    # Add links and varfields that reference records of the wrong type.
    mixed_records = titles + volumes + copies[-20:] + orders[:3]
    for table in library.rows:
        for _ in range(5 * table.endswith("_link")):
            library.add(table, choice(mixed_records), choice(mixed_records))
    for _ in range(45):
        key = display_key_of(choice(titles[:60]))
        key_variants = [key] * 6 + [key[:-1], f"b{'0' * 20}{key[1:]}"]
        key_variants += [f"{key}\n", key.upper(), "b4294967296"]
        library.add("varfield", choice(mixed_records), "k", choice(key_variants))
        library.add("varfield", choice(titles), "w", choice(key_variants))
        library.add(
            "varfield", choice(volumes), choice("vvV"), choice(["v.1", "v.2", ""])
        )
        for _ in range(2):
            library.add("varfield", choice(titles), "t", choice(_NAMES))

    hold_targets = titles[:50] * 3 + titles[:12] * 6 + titles[60:]
    hold_targets += volumes * 3 + copies[-40:] + orders[:2]
    for _ in range(900):
        record = choice(hold_targets)
        patron = choice(patrons + patrons[:10] * 3 + [5])
        placed = random_timestamp()
        for _ in range(choice([1, 1, 1, 2, 3])):
            library.hold(
                record,
                placed
                + choice([0, 10, 30]) * _MINUTE
                + choice([0, 0, 1]) * _MICROSECOND,
                patron_record_id=patron,
                is_ir=rng.random() < 0.03,
                is_ill=rng.random() < 0.03,
                is_frozen=rng.random() < 0.1,
                delay_days=choice([0, 0, 0, 10, 30, -10, 255]),
                pickup_location_code=choice(_BRANCHES),
                expires_gmt=random_timestamp() + timedelta(days=200),
                note=choice(_NOTES),
            )

    for table, rows in library.rows.items():
        has_key = table in _KEYED_TABLES or table == "order_record_received"
        if not has_key:
            rows += [dict(row) for row in rows if rng.random() < 0.15]
        for row in rows:
            row.update(
                {column: None for column in list(row)[has_key:] if rng.random() < 0.03}
            )
        rng.shuffle(rows)

    # Add loans and hold activity for the four weeks after the as-of time.
    for copy in rng.sample(copies, 70):
        library.lend(
            copy,
            choice([random_timestamp(), ago(days=-rng.randrange(30)), None]),
            choice(patrons),
        )
    hold_ids = [hold["id"] for hold in library.rows["hold_request"]]
    later_holds = library.export_again(*rng.sample(hold_ids, len(hold_ids) // 3))
    for hold_id in rng.choices(hold_ids, k=300):
        column = choice(list(later_holds[hold_id])[1:])
        later_holds[hold_id][column] = choice(
            [None, *[later_holds[choice(hold_ids)][column]] * 3]
        )
    for i in range(300):
        library.rows["hold_request_later"].append(
            later_holds[choice(hold_ids)] | {"id": -i}
        )
    for hold_id in rng.choices([*hold_ids, None, 5], k=2 * len(hold_ids)):
        library.close(hold_id, choice(_OUTCOMES), rng.randint(-1, 29))
    return library
