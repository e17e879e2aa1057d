"""Small synthetic tables covering nulls, duplicates, orphaned foreign keys and edge cases."""

import datetime
import random

from tests.support import NOON, build_pdf, receipt_text

HOT_PRODUCT_ID = 1

WAREHOUSES = [
    (1, '["Calzado", "Ropa"]'),
    (2, " calzado ,JUGUETES,,\u00a0baño\t"),
    (3, '["Calzado", "Ropa"]'),
    (10, "['Juguetes', \"Men's\", 'None']"),
    (11, None),
    (12, "{Calzado,Ropa,Baño}"),
    (20, "Ropa,Acuarios"),
    (21, "[]"),
]
WAREHOUSE_LISTS = [
    (1, ["Ropa", " CALZADO ", "Ropa"]),
    (2, ["Calzado, Hogar", None, ""]),
    (3, ["Men's", 'a"b', "c'\"d", "e\\"]),
    (10, []),
    (11, None),
    (12, []),
    (30, ["Juguetes"]),
]
CATEGORIES = [
    *["Calzado", "Ropa", "Juguetes"] * 3,
    *[
        "CALZADO",
        "Calzado ",
        "Baño",
        "Bano",
        "Ban\u0303o",
        "Hogar",
        "Men's",
        "None",
        "",
        None,
    ],
]
NAMED_PRODUCTS = [
    (0, "Cero", "Calzado"),
    (HOT_PRODUCT_ID, "Botas", "Calzado"),
    (2, 'Muñeca (x2) \\ 3/4"', "Juguetes"),
    (3, "Lámpara", "Hogar"),
    (4, "Caja", None),
    (5, "Cable", "Calzado"),
    (6, "Cable", "Juguetes"),
    (7, "Gorra ", "Ropa"),
    (8, "", "Ropa"),
    (9, None, "Ropa"),
    (10, None, "Ropa"),
    (11, "Dos\nlíneas", "Ropa"),
    (-3, "Pecera", "Acuarios"),
]
EDGE_CASE_RECEIPT_TEXTS = [
    "",
    receipt_text(quantity=0),
    receipt_text(quantity=-5),
    receipt_text(quantity="1,500"),
    receipt_text(quantity="12.7"),
    receipt_text(quantity="0" * 30 + "7"),
    receipt_text(quantity=2**63),
    receipt_text(quantity="x\nCantidad: 7\nCantidad: 8.5"),
    receipt_text(name=""),
    receipt_text(name="Botas\nProducto: Caja"),
    receipt_text(day="5-3-2024"),
    receipt_text(day="31-02-2024"),
    receipt_text(day="29-02-2024"),
    receipt_text(day="01-01-0000"),
    receipt_text(day="10-10-1582"),
    receipt_text().lower(),
    receipt_text().replace("\n", "\r\n"),
    receipt_text().replace("\n", "\r"),
    receipt_text().replace(": ", ":\u00a0\t"),
    "Observaciones: " + "sin novedad " * 3000 + "\n" + receipt_text(),
    "Cantidad: 3\nFecha de Ingreso: 05-03-2024\nProducto: \n",
    *map(
        receipt_text,
        ["Cero", "Cable", "botas", "Bota", "Lampará", "Gorra", "Zz", "Sombrilla"],
    ),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    products = NAMED_PRODUCTS + [
        (number, f"Artículo {number}", CATEGORIES[number % len(CATEGORIES)])
        for number in range(100, 160)
    ]
    stocked_ids = [product_id for product_id, *_ in products if product_id >= 0]

    def random_product_id() -> int | None:
        return (
            HOT_PRODUCT_ID
            if rng.random() < 1 / 3
            else rng.choice([*stocked_ids, None, 999])
        )

    def random_warehouse_id() -> int | None:
        return rng.choice([1, 1, 1, 2, 2, 2, 3, 3, 10, 10, 11, 12, 77, None])

    def random_date() -> datetime.date | None:
        offset = rng.choice([-400, -31, -1, -1, 0, 0, 9, 10, 40, None])
        return (
            None
            if offset is None
            else datetime.date(2024, 9, 1) + datetime.timedelta(offset)
        )

    def random_timestamp() -> datetime.datetime:
        return NOON + datetime.timedelta(
            hours=rng.choice([-13, 0, 0, 11.9999, 12, 5000])
        )

    receipts = [
        (
            500 + 3 * number,
            random_product_id(),
            rng.choice([1, 5, 10, 10, 11, 60, 0, -4, 2**33, None]),
            random_date(),
        )
        + (random_warehouse_id() if rng.random() < 0.7 else None,)
        for number in range(700)
    ] + [(3000, -3, 0, None, None), (3001, -3, 5, None, None)]
    updates = [
        (
            number,
            rng.choice([*range(500, 700, 3), 1, None]),
            random_warehouse_id(),
            random_timestamp(),
        )
        for number in range(200)
    ]
    names = [name for _, name, _ in products if name and name.isprintable()]
    texts = EDGE_CASE_RECEIPT_TEXTS + [
        receipt_text(
            rng.choice(["Botas", rng.choice(names)]),
            rng.choice([5, 10, 70]),
            "01-09-2024",
        )
        for _ in range(60)
    ]
    encodings = ["plain", "flate", "ascii85"]
    contents = [
        build_pdf(text, "Página 2", encoding=rng.choice(encodings)) for text in texts
    ]
    contents += [
        b"",
        b"",
        b"not a pdf",
        b"not a pdf",
        build_pdf(),
        build_pdf(receipt_text())[:-40],
    ]
    edge_case_paths = [
        "_a.pdf",
        ".b.pdf",
        "c d (1).pdf",
        "ñ%20+.pdf",
        "E.PDF",
        "f.pdf.tmp",
        "old/g.pdf",
    ]
    return {
        "products": products,
        "warehouses": WAREHOUSES,
        "warehouse_lists": WAREHOUSE_LISTS,
        "capacities": [
            (
                random_warehouse_id(),
                random_product_id(),
                rng.choice([20, 21, 100, 100, 0, -1, None]),
                min_units,
            )
            for min_units in rng.choices([0, 10, 90, -2, None], k=600)
        ]
        + [(20, -3, 5000, 1)],
        "inventory": [
            (
                random_warehouse_id(),
                random_product_id(),
                rng.choice([0, 9, 19, 85, 95, 120, -7, None]),
            )
            for _ in range(200)
        ],
        "sales_history": [
            (
                random_warehouse_id(),
                random_product_id(),
                rng.choice([1, 1, 3, 40, 0, -2, None]),
            )
            for _ in range(900)
        ],
        "receipts": receipts,
        "assignment_updates": updates + rng.sample(updates, 20),
        "receipt_files": [
            (f"{n}.pdf", random_timestamp(), content)
            for n, content in enumerate(contents)
        ]
        + [
            (path, random_timestamp(), build_pdf(receipt_text()))
            for path in edge_case_paths
        ],
        "receipt_texts": [
            (f"scan {n}.pdf", text) for n, text in enumerate([*texts, None])
        ],
    }
