"""Generate a small synthetic extract that covers edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are common.
Keys are skewed: one partner, invoice, booking, token and external ID each get about a third of the references.
Any foreign key may be orphaned, any optional column may be null, and many bodies and files are malformed.
"""

import json
import random
from pathlib import Path

from tests.support import extract

SAMPLE_NAMES = [
    "Vela Lodge",
    " vela\t LODGE ",
    'Ada & <Bo> "O\'Neil"',
    "Émile, Jr.",
    "emile, jr.",
    "back\\slash\r\nnew line\r",
    "宿 🌿",
    "～ wide",
    "<%= amount %> $1",
    " ",
    "",
]
DAYS = [
    "2024-06-14",
    "2024-06-15",
    "2024-12-31",
    "2025-01-01",
    "2025-03-11",
    "2025-03-14",
    "2025-03-15",
    "2025-05-16",
    "2025-05-17",
    "2025-06-15",
    "2025-06-16",
    "2025-07-15",
    "2025-07-16",
    "2026-06-15",
    "2026-06-16",
]
DUE_DAYS = [
    *DAYS[:9],
    "2025-03-16",
    "2025-03-17",
    "2025-04-15",
    "2025-04-16",
    "2025-06-07",
    "2025-06-08",
    "2025-06-15",
]
TIMES = [
    "2024-06-30 23:59:59.999999",
    "2024-07-01 00:00",
    "2025-03-09 02:30",
    "2025-04-10 10:00",
    "2025-04-10 10:00:00.000001",
    "2025-06-05 08:00",
    "2025-06-11 23:59:59.999999",
    "2025-06-12 00:00",
    "2025-06-12 08:00",
    "2025-06-12 08:00:00.000001",
    "2025-06-14 00:00",
    "2025-06-15 08:00",
]
MONTHS = [f"2024-{month:02d}-01" for month in range(3, 13)] + [
    f"2025-{month:02d}-01" for month in range(1, 6)
]
AMOUNTS = [
    "0.00",
    "0.10",
    "0.03",
    "-0.10",
    "-470.30",
    "1000.00",
    "3333.33",
    "99999999.99",
]
RATES = [None, "0.00", "12.50", "15.00", "999.99"]
BOOKING_STATES = [
    "scheduled",
    "completed",
    "completed",
    "canceled",
    "rescheduled",
    "rescheduled",
    "Completed",
    None,
]
POSTED_AMOUNTS = [
    1200,
    1200,
    19.995,
    "750.5",
    "-3",
    0,
    "0.00",
    "",
    None,
    "2,480.00",
    "1e3",
    99999999.995,
    True,
]
POSTED_DAYS = [*DAYS, "2025-09-31", "2025-6-1", "2025-06-01\n", "", None]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "a=1",
    '{"guest_name": "cut',
    "{} trailing",
    "{'status': 'x'}",
    "[{}]",
]
TEMPLATE_KEYS = ["first", "final", "broken", "off", "nudge", "unlisted", None]


class RandomDataGenerator(random.Random):
    def id(self, max_id: int) -> int:
        """Return ID 1 a third of the time, otherwise a random ID that may slightly exceed ``max_id``."""
        return 1 if self.random() < 1 / 3 else self.randint(2, max_id + 2)

    def maybe(self, value):
        return value if self.random() < 0.85 else None

    def time(self):
        return self.maybe(self.choice(TIMES))

    def body(self, fields: dict) -> str | None:
        if self.random() < 0.1:
            return self.choice(MALFORMED_BODIES)
        return json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.95}
        )


def write_edge_case_extract(parent: Path, seed: int = 0) -> str:
    return extract(parent, f"awkward-{seed}", **generate_edge_case_tables(seed))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    bookings = [_make_booking(rng, booking_id) for booking_id in range(1, 401)]
    partner_months = [
        (partner_id, month) for partner_id in range(1, 32) for month in MONTHS
    ]
    forms = [
        _make_form(rng, form_id, *key)
        for form_id, key in enumerate(rng.sample(partner_months, 250), start=1)
    ]
    requests = [
        _make_request(rng, request_id, forms, bookings)
        for request_id in rng.sample(range(1, 2000), 900)
    ]
    events = [_make_event(rng) for _ in range(250)]
    return {
        "partners": [_make_partner(rng, partner_id) for partner_id in range(1, 31)],
        "bookings": bookings,
        "invoices": [_make_invoice(rng, invoice_id) for invoice_id in range(1, 151)],
        "invoice_line_items": [
            _make_line_item(rng, line_item_id) for line_item_id in range(1, 201)
        ],
        "verification_forms": forms,
        "monthly_traffic_reports": [
            _traffic(rng, report_id, *key)
            for report_id, key in enumerate(rng.sample(partner_months, 350))
        ],
        "notifications": [
            _make_notification(rng, notification_id)
            for notification_id in range(1, 181)
        ],
        "email_templates": _make_templates(),
        "email_activity_log": [
            _make_email(rng, email_id) for email_id in range(1, 401)
        ],
        "traffic_uploads": [_make_upload(rng, upload_id) for upload_id in range(1, 61)],
        "api_requests": requests + rng.choices(requests, k=100),
        "payment_events": events + rng.choices(events, k=40),
        "provider_receipts": 2
        * [
            _make_receipt(rng, receipt_id)
            for receipt_id in rng.sample(range(1, 500), 300)
        ],
    }


def _make_terms(rng: RandomDataGenerator) -> dict:
    flat_rate = rng.choice([None, "0.00", "200.00"])
    commission_type = rng.choice(["percentage", "flat_rate", "Flat_Rate"])
    return {
        "commission_type": commission_type,
        "commission_rate": rng.choice(RATES),
        "flat_rate_amount": flat_rate,
    }


def _make_partner(rng: RandomDataGenerator, partner_id: int) -> dict:
    terms = _make_terms(rng)
    return terms | {
        "partner_id": partner_id,
        "partner_name": rng.choice(SAMPLE_NAMES),
        "partner_email": (
            f"p{partner_id}@test.example"
            if partner_id % 3
            else f" P{partner_id - 1}@test.example"
        ),
        "contact_info": rng.choice(
            [
                None,
                "",
                " ",
                f"Desk {partner_id // 4}",
                f"DESK {partner_id // 4} ",
                "p1@test.example",
            ]
        ),
        "commission_type": rng.maybe(terms["commission_type"]),
        "created_at": rng.time(),
        "updated_at": rng.time(),
    }


def _make_booking(rng: RandomDataGenerator, booking_id: int) -> dict:
    return {
        "booking_id": booking_id,
        "partner_id": rng.id(30),
        "guest_name": rng.choice(SAMPLE_NAMES),
        "service_date": rng.choice(DAYS),
        "expected_net_revenue": rng.choice(AMOUNTS),
        "status": rng.choice(BOOKING_STATES),
        "final_net_revenue": rng.maybe(rng.choice(AMOUNTS)),
        "rescheduled_date": rng.maybe(rng.choice(DAYS)),
        "notes": rng.maybe("kept"),
        "invoiced": rng.choice([False, False, False, True, None]),
    } | {
        name: rng.time()
        for name in ("reported_date", "verification_date", "created_at", "updated_at")
    }


def _make_invoice(rng: RandomDataGenerator, invoice_id: int) -> dict:
    return {
        "invoice_id": invoice_id,
        "booking_id": rng.choice([None, rng.id(400)]),
        "partner_id": rng.id(30),
        "amount": rng.choice(AMOUNTS),
        "external_invoice_id": rng.maybe(f"X{rng.id(120)}"),
        "status": rng.choice(
            ["pending", "sent", "sent", "paid", "paid", "failed", "PAID", None]
        ),
        "due_date": rng.choice(DUE_DAYS),
        "billing_cycle": rng.choice([None] * 6 + MONTHS[-9:] + ["2025-07-01"]),
    } | {
        name: rng.time()
        for name in ("sent_date", "paid_date", "created_at", "updated_at")
    }


def _make_line_item(rng: RandomDataGenerator, line_item_id: int) -> dict:
    default_terms = {"commission_type": "percentage", "commission_rate": "15.00"}
    return rng.choice([default_terms, _make_terms(rng)]) | {
        "line_item_id": line_item_id,
        "invoice_id": rng.id(150),
        "booking_id": rng.id(400),
        "guest_name": rng.choice(SAMPLE_NAMES),
        "service_date": rng.choice(DAYS),
        "revenue": rng.choice(AMOUNTS),
        "line_item_amount": rng.choice(AMOUNTS),
    }


def _make_form(
    rng: RandomDataGenerator, form_id: int, partner_id: int, month: str
) -> dict:
    ids = {
        "unique_token": f"token-{form_id}",
        "form_id": form_id,
        "partner_id": partner_id,
        "report_month": month,
    }
    status = {
        "status": rng.choice(["sent", "sent", "submitted", "overdue", "Sent", None])
    }
    timestamps = {
        name: rng.time() for name in ("sent_date", "submitted_date", "updated_at")
    }
    return (
        ids
        | status
        | timestamps
        | {"form_data": _make_form_data(random.Random(form_id))}
    )


def _make_form_data(rng: random.Random) -> str | None:
    responses = [
        {
            "id": rng.choice(
                [
                    booking_id,
                    booking_id,
                    booking_id,
                    str(booking_id),
                    booking_id + 0.0,
                    2**63,
                    None,
                ]
            ),
            "status": rng.choice(
                ["completed", "completed", "canceled", "rescheduled", "Completed", None]
            ),
            "final_revenue": rng.choice(
                [
                    1000,
                    0.005,
                    "1000.00",
                    "-0.005",
                    "99999999.995",
                    "1e3",
                    "",
                    True,
                    None,
                ]
            ),
            "rescheduled_date": rng.choice(
                [*DAYS, "2025-09-31", "2025-6-1", 20250615, None]
            ),
        }
        for booking_id in rng.choices(range(1, 410), k=rng.randint(0, 60))
    ]
    json_text = json.dumps([*responses, 7, None])
    return rng.choice(
        [json_text] * 6
        + [json_text[:-1], f"{json_text}]", '{"retreats":[1]}', "", None]
    )


def _traffic(
    rng: RandomDataGenerator, report_id: int, partner_id: int, month: str
) -> dict:
    counts = {
        "traffic_delivered": rng.choice([None, 0, 500, 2**31 - 1]),
        "warm_leads_sent": rng.choice([None, 0, 3, 3, 40]),
    }
    return {
        "report_id": report_id,
        "partner_id": partner_id,
        "report_month": month,
        "created_at": rng.time(),
    } | counts


def _make_notification(rng: RandomDataGenerator, notification_id: int) -> dict:
    return {
        "notification_id": notification_id,
        "notification_type": rng.choice(
            ["verification_overdue", "payment_overdue", "new_booking", "other"]
        ),
        "title": "Title",
        "message": rng.choice(SAMPLE_NAMES),
        "related_partner_id": rng.maybe(rng.id(30)),
        "related_booking_id": rng.maybe(rng.id(400)),
        "related_invoice_id": rng.maybe(rng.id(150)),
        "is_read": rng.choice([False, False, True, None]),
        "created_at": rng.time(),
        "read_at": rng.time(),
    }


def _make_templates() -> list[dict]:
    rows = [
        (
            "first",
            "Bill <%=invoiceId%>",
            "<%=  partnerName %>: $<%= amount %> <%= dueDate %><%= daysOverdue %>",
            True,
            7,
        ),
        ("final", "<%= partnerName %>", "100% <% code %> <%= two words %>", True, None),
        ("broken", "<%= PartnerName %>", "", True, 90),
        ("off", "Plain", "<%= nobody %>", None, -3),
        (
            "nudge",
            "<%= reportMonth %>",
            "<%= verificationUrl %> by <%= deadline %>",
            True,
            3,
        ),
    ]
    columns = ("template_key", "subject", "html_body", "is_active", "send_delay_days")
    return [
        dict(zip(columns, row))
        | {
            "template_id": template_id,
            "template_name": "Same" if template_id % 2 else "é",
        }
        | {
            "send_trigger": (
                "verification_overdue" if row[0] == "nudge" else "payment_overdue"
            )
        }
        for template_id, row in enumerate(rows)
    ]


def _make_email(rng: RandomDataGenerator, email_id: int) -> dict:
    return {
        "email_id": email_id,
        "partner_id": rng.maybe(rng.id(30)),
        "template_key": rng.choice(TEMPLATE_KEYS),
        "recipient_email": f"someone{email_id % 9}@test.example",
        "subject": "Subject",
        "sent_at": rng.time(),
        "status": rng.choice(
            ["sent", "sent", "sent", "failed", "bounced", "queued", None]
        ),
        "related_booking_id": rng.maybe(rng.id(400)),
        "related_invoice_id": rng.maybe(rng.id(150)),
    }


def _make_upload(rng: RandomDataGenerator, upload_id: int) -> dict:
    counts = [
        "12",
        " +7 ",
        '"1,480"',
        "37 approx",
        "n/a",
        "-5",
        "",
        "2147483647",
        "2147483648",
        "-2147483648",
    ]
    field_generators = {
        "partner_email": lambda: rng.choice(
            ["p{}@test.example", ' "p{}@test.example"\t', "P{}@test.example"]
        ).format(rng.id(30)),
        "traffic_delivered": lambda: rng.choice(counts),
        "warm_leads_sent": lambda: rng.choice(counts),
        "campaign": lambda: rng.choice(["", '"two\n\nlines"', '"the ""big"" one"']),
    }
    header = rng.sample(list(field_generators), 4)
    records = [
        ",".join(field_generators[name]() for name in header)
        for _ in range(rng.randint(0, 12))
    ]
    text = rng.choice(["\n", "\r\n", "\n \n"]).join([", ".join(header), *records])
    malformed = [
        None,
        "",
        text + '\n"open',
        text + "\na,b",
        text + '\na"b,1,2,3',
        text.replace("partner_", "Partner_"),
    ]
    file_data = rng.choice(malformed) if rng.random() < 0.25 else text
    metadata = {
        "upload_id": upload_id,
        "filename": "traffic.csv",
        "report_month": rng.choice([*MONTHS[-2:], "2025-06-01"]),
    }
    return metadata | {"uploaded_at": rng.time(), "file_data": file_data}


def _make_request(
    rng: RandomDataGenerator, request_id: int, forms: list[dict], bookings: list[dict]
) -> dict:
    form = forms[rng.id(100)]
    token = rng.choice([form["unique_token"]] * 12 + [None, "TOKEN-1"])
    booking_fields = {
        "guest_name": rng.choice([*SAMPLE_NAMES, None, "🌿" * 255, "x" * 256]),
        "service_date": rng.choice(POSTED_DAYS),
        "expected_net_revenue": rng.choice(POSTED_AMOUNTS[:5] * 2 + POSTED_AMOUNTS),
        "status": rng.choice([*BOOKING_STATES, ""]),
        "final_net_revenue": rng.choice(POSTED_AMOUNTS),
        "notes": rng.choice([None, "", " note "]),
    }
    partner_fields = {
        "name": rng.choice([*SAMPLE_NAMES, None]),
        "email": rng.choice(
            [f"p{rng.randint(1, 60)}@test.example"] * 8 + ["", None, "x" * 256]
        ),
        "contact_info": rng.choice([None, "", "Desk"]),
        "commission_rate": rng.choice(
            [None, 0, 12.345, "17.5", 15, 15, "", "15%", 999.995]
        ),
        "commission_type": rng.choice(
            [None, "percentage", "flat_rate", "flat_rate", "", "flat"]
        ),
        "flat_rate_amount": rng.choice([None] * 8 + POSTED_AMOUNTS),
    }
    template_fields = {
        "name": rng.choice([None, None, "", f"Name {request_id}", 5]),
        "subject": rng.choice([None, f"Subject {request_id}"]),
        "variables": rng.choice([None, None, [], ["a", "b"], ["a", None], "a"]),
        "is_active": rng.choice([None, None, True, False, "true"]),
        "send_delay_days": rng.choice([None, None, 0, -2, 14, 2**31, 1.5]),
    }
    partner_booking_ids = [
        row["booking_id"] for row in bookings if row["partner_id"] == form["partner_id"]
    ]
    form_fields = {}
    for booking_id in [
        *rng.sample(partner_booking_ids, min(len(partner_booking_ids), 3)),
        rng.id(400),
        "007",
    ]:
        form_fields[f"status_{booking_id}"] = rng.choice(
            [*BOOKING_STATES, "completed", ""]
        )
        form_fields[f"final_revenue_{booking_id}"] = rng.choice(
            [*AMOUNTS, "12.345", "1,5", "100000000", ""]
        )
        form_fields[f"rescheduled_date_{booking_id}"] = rng.choice(POSTED_DAYS)
        form_fields[f"notes_{booking_id}"] = rng.choice(["", f" note {request_id}"])
    partner_params = {"partner_id": rng.maybe(rng.id(30))}
    partner_delete_params = {"partner_id": rng.maybe(rng.randint(2, 200))}
    route_specs = {
        "booking_report": (8, partner_params, booking_fields),
        "admin_booking": (8, partner_params, booking_fields),
        "portal_booking": (8, {"token": token}, booking_fields),
        "form_submit": (20, {"token": token}, form_fields),
        "booking_update": (15, {"booking_id": rng.maybe(rng.id(100))}, booking_fields),
        "booking_delete": (3, {"booking_id": rng.maybe(rng.randint(2, 420))}, {}),
        "partner_create": (10, {}, partner_fields),
        "partner_update": (12, partner_params, partner_fields),
        "partner_delete": (3, partner_delete_params, {}),
        "notification_read": (3, {"notification_id": rng.maybe(rng.id(180))}, {}),
        "notification_delete": (2, {"notification_id": rng.maybe(rng.id(180))}, {}),
        "notification_read_all": (0.3, {}, {}),
        "note_add": (
            12,
            partner_params | {"actor": rng.choice([None, "", "desk"])},
            {"note": rng.choice([*SAMPLE_NAMES, None])},
        ),
        "note_delete": (6, {"note_id": rng.maybe(rng.randint(1, 2000))}, {}),
        "template_update": (
            8,
            {"template_key": rng.choice(TEMPLATE_KEYS)},
            template_fields,
        ),
    }
    (route,) = rng.choices(
        list(route_specs), [weight for weight, _, _ in route_specs.values()]
    )
    _, params, fields = route_specs[route]
    return {
        "request_id": request_id,
        "received_at": rng.choice(TIMES[5:]),
        "route": route,
        "body": rng.body(fields),
    } | params


def _make_event(rng: RandomDataGenerator) -> dict:
    amount = {"value": rng.choice([*AMOUNTS, "1,0", "100000000"])}
    resource = {
        "id": rng.maybe(f"X{rng.id(130)}"),
        "status": rng.choice(["PAID", "SENT", "paid", None]),
        "amount": amount,
    }
    event_type = rng.choice(
        ["INVOICING.INVOICE.PAID"] * 4
        + ["invoicing.invoice.paid", "INVOICING.INVOICE.CREATED", None]
    )
    body = rng.body(
        {
            "event_type": event_type,
            "resource": rng.choice([resource] * 9 + ["text", [1]]),
        }
    )
    return {
        "event_id": f"E{rng.id(200)}",
        "event_time": rng.choice(TIMES),
        "received_at": rng.choice(TIMES),
        "body": body,
    }


def _make_receipt(rng: RandomDataGenerator, receipt_id: int) -> dict:
    return {
        "receipt_id": receipt_id,
        "invoice_id": rng.id(150),
        "external_invoice_id": rng.choice(
            [None, "", " ", f"X{rng.id(130)}", f"Y{receipt_id}"]
        ),
        "sent_date": rng.maybe(rng.choice(TIMES[:3])),
        "payment_url": rng.choice([None, "", f"https://pay.test/{receipt_id}?a=1&b=2"]),
        "received_at": rng.choice(TIMES),
    }
