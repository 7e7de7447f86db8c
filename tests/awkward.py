"""A small catalog of edge cases. All data, including the malformed records, is synthetic.

The data is skewed: one hub paper appears on each side of a third of all pairs, and a third of the
papers share one title. Every column that allows null, duplicate or malformed values has many.
"""

import random
from datetime import UTC, datetime, timedelta

HUB_ID = 5_000_000_017
PAPER_IDS = [HUB_ID, -3, 0, *range(1, 88)]
UNKNOWN_IDS = [900, 901, 902, 903]
WORDS = "gauge Gauge theory, éoire ÉOIRE λ-brane 𝔽 black hole of a non stop dual flux spin".split()
AUTHOR_NAMES = [
    "A. Ito",
    " A. Ito",
    "a. ito",
    "B. Roy",
    "C. Wu",
    "É. Paz\t",
    "D. Ray",
    "",
    " ",
]
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

MALFORMED_PAPER_LINES = [
    "",
    " ",
    "id,year,title,authors,journal,abstract",
    '200,1999,"never closed,A,J,text',
    '201,1999,"closed" early,A,J,text',
    '202,1999,"doubled "" quote",A,J,text',
    r'203,n.d.,"a \"quoted\" word, and \\ and \x",,"",ends in \\',
    r'204,19999,"escaped end\"',
    r'205,0007,"backslash end\\"',
    '"206","2001",bare "quote" inside, "A, B",J,text,extra',
    '207,2001,t,a,j,text,"bad seventh',
    "208",
    "0209,2001,carriage\rreturn,,,tail\r",
    " 210,2001,padded id",
    "+211,2001,signed id",
    "١٢,2001,digits that are not ASCII",
    "1234567890123456789,2001,nineteen digits",
    ",2001,no id",
    "212,2001,equally long ￮",
    "212,2001,equally long 𝔽",
    "212,2001,shorter",
    '212,2001,"longest of them all, but never closed',
]
MALFORMED_PAIR_LINES = [
    *(
        "",
        "src dst label",
        "1\t2\t1",
        "1  2 1",
        "1 2 1 ",
        " 1 2 1",
        "1 2",
        "1 2 1.0",
        "1 2 01",
    ),
    *("001 002 0 more", "1234567890123456789 2 1", "1 2 1\r", "# 1 2", "-3 1 1"),
]
MALFORMED_CITATION_LINES = [
    *(
        "",
        "# citing\tcited",
        "#",
        " #1\t2",
        "1 2",
        "1\t",
        "1\t\t2",
        "01\t002\tmore",
        "1v2\t3",
    ),
    "4\t5\r",
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate the rows of all nine tables, keyed by table name."""
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def random_text(max_words):
        if rng.random() < 0.15:
            return rng.choice([None, "", " ", "\t\n", " "])
        words = rng.choices(
            WORDS + [f"w{n}" for n in range(40)], k=rng.randint(1, max_words)
        )
        separators = rng.choices([" "] * 12 + ["  ", "\t", "\r\n", "\v"], k=len(words))
        return rng.choice(["", "", "", " "]) + "".join(
            map(str.__add__, words, separators)
        )

    def random_paper_fields():
        use_shared_text = rng.random() < 1 / 3
        return (
            maybe_null(
                rng.choice([1995, 1996, 1996, 2000, 2003, 2003, 2004, 2019, 2020, 1900])
            ),
            (
                "Reply to a comment"
                if use_shared_text
                else random_text(rng.choice([3, 10, 30]))
            ),
            maybe_null(",".join(rng.choices(AUTHOR_NAMES, k=rng.randint(1, 5)))),
            maybe_null(rng.choice(["Phys.A", "phys.a", "Phys.A ", "", "Phys.B"]), 0.2),
            "no summary" if use_shared_text else random_text(60),
        )

    def random_paper_id():
        if rng.random() < 1 / 3:
            return HUB_ID
        return maybe_null(rng.choice(PAPER_IDS[:62] + UNKNOWN_IDS), 0.03)

    def random_pair():
        return (
            (7, HUB_ID)
            if rng.random() < 0.15
            else (random_paper_id(), random_paper_id())
        )

    def random_timestamp():
        return START_TIME + timedelta(
            hours=12 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def to_csv_line(row):
        fields = ("" if v is None else str(v).replace("\n", " ") for v in row)
        return ",".join(f'"{field}"' if "," in field else field for field in fields)

    def assign_to_files(lines):
        return [
            (rng.choice(["a.txt", "b 1.txt"]), line) for line in with_duplicates(lines)
        ]

    papers = [(paper_id, *random_paper_fields()) for paper_id in PAPER_IDS]
    labeled_pairs = [
        (*random_pair(), rng.choice([0, 0, 0, 1, 1, 1, 1, 2, None])) for _ in range(700)
    ]
    chain_ids = rng.sample(PAPER_IDS[62:82], 20)
    citations = [
        *(random_pair() for _ in range(350)),
        *zip(chain_ids, chain_ids[1:]),
        (82, 83),
        (83, 82),
    ]
    updated_ids = [*PAPER_IDS[:12], *UNKNOWN_IDS, HUB_ID, HUB_ID, HUB_ID, 900, 900]
    return {
        "papers": with_duplicates(papers),
        "labeled_pairs": with_duplicates(labeled_pairs),
        "citations": with_duplicates(citations),
        "score_requests": with_duplicates(
            [(n, *random_pair(), maybe_null(random_timestamp())) for n in range(300)]
        ),
        "citation_feed": with_duplicates(
            [
                (n, *random_pair(), maybe_null(random_timestamp()), random_timestamp())
                for n in range(300)
            ]
        ),
        "paper_updates": with_duplicates(
            [
                (
                    n,
                    maybe_null(rng.choice(updated_ids)),
                    maybe_null(random_timestamp(), 0.3),
                    maybe_null(n % 4 == 0),
                    *random_paper_fields(),
                )
                for n in range(80)
            ]
        ),
        "paper_lines": assign_to_files(
            [*map(to_csv_line, papers), *MALFORMED_PAPER_LINES]
        ),
        "pair_lines": assign_to_files(
            [" ".join(map(str, row)) for row in labeled_pairs] + MALFORMED_PAIR_LINES
        ),
        "citation_lines": assign_to_files(
            [f"{src_id}\t{dst_id}" for src_id, dst_id in citations]
            + MALFORMED_CITATION_LINES
        ),
    }
