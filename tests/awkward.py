"""Generate a small synthetic scrape that covers the portal's edge cases.

Columns have low cardinality, so ties and duplicates are common. The data is skewed: one buyer,
firm, tender and key each account for about a third of the rows. Any column may be null, and much
of the text is deliberately malformed.
"""

from __future__ import annotations

import hashlib
import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import award, notice, portal_time, write_scrape

BUYERS = (
    "Velmora Uplands||Roads Division",
    " velmora uplands  roads-division ",
    "West Olvane North Board",
    "Harbour at Port Zeo",
    "Straße Works, W.O.",
    "Clinics of Velmura",
    "Olvan Depot",
    "Depot at Town",
    "***",
    "",
)
FIRMS = (
    "Karu Builders Ltd",
    "KARU BUILDERS, LTD.",
    "Karu Builder Ltd",
    "Daru Builders Ltd",
    "aru builders ltd",
    "Karu Bulders Ltd",
    "Teva & Sons",
    "NA",
    "-",
    "Aba, Bab, Cab, Dab",
    "dab,cab , bab,aba,Aba",
    "Aba, Bab, Cab, Dab, Eba",
    "Eba, Aba, Teva & Sons",
)
ADDRESSES = (
    "12 Mill Lane, Zeo",
    "12, MILL LANE ZEO",
    "NA",
    "4 Old Quay, Zeo",
    "-",
    "9 Hill Top",
)
TITLES = (
    "Repair of Pump-House",
    "repair of pump house ",
    "New pump houses",
    'A "quoted",\r\nbroken\\ title',
    "पंप घर",
    "pipes " * 3000 + "pump\u00a0house",
    "",
)
GOOD_AMOUNTS = ("₹ 2,00,000", 250000, "500000", "9" * 14)
AMOUNTS = (*GOOD_AMOUNTS, "Rs. 750", "900/-", "12.", "-5", "0", "", "1e5")
COUNTS = ("1", 3, "45 Days", "4.00", "-1", "0", "3000000000", "NA", "3650", "3651")
SECTORS = ("Civil Works", "civil works", "Medical", "")
STATUSES = ("Active", " active ", "Under\u00a0Evaluation", "Cancelled", "")
BAD_TIMES = (
    "31-Feb-2021 10:00 AM",
    "05-Mar-5023 10:00 AM",
    "5-mar-23 1:5 pm",
    " 14-MAR-2021   02:30 am\n",
    "07-Aug-2020 03:30 PM+05:30",
    "07-Aug-2020 03:30 PM +0530",
    "07-Aug-2020 13:30 PM",
    "2021-03-14 10:00:00",
    "",
)
BAD_SCRAPE_TIMES = (
    "2026-03-08 02:30:00",
    "2026-03-08T02:30:00.5",
    "2026-03-08 02:30:00.5+02",
    "",
)
BAD_JSON = (
    None,
    "",
    " \n",
    "[]",
    "null",
    "7",
    "{}",
    '{"Name": null, "Unknown": {"Name": "x"}}',
    '{"Tender Type": "Open", "Organisation Name": "Ze',
    '{"Tender Type": "Open"} trailing',
    '{"Tender Type": "Open"},{"Tender Type": "Other"}',
    '{"Tender Type": "", "Tender Type": "second", "Organisation Name": "Zeo"}',
    "<html>busy</html>",
)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: Sequence) -> object:
        """Return the first value about a third of the time, occasionally None, else a random one."""
        draw = self.random.random()
        return (
            None
            if draw < 0.06
            else values[0] if draw < 0.4 else self.random.choice(values)
        )

    def time(self) -> str | None:
        start = datetime(self.random.choice([2021, 2021, 2020]), 3, 1)
        days = self.random.choice([0, 0, 7, 13, 29, 30, 31])
        minutes = self.random.choice([0, 150])
        valid_ts = portal_time(start + timedelta(days=days, minutes=minutes))
        return valid_ts if self.random.random() < 0.8 else self.pick(BAD_TIMES)

    def scraped_at(self) -> str | None:
        minutes = self.random.choice([0, 30, 60, 91, 150, 1440, 1470, 1500, 3000])
        valid_ts = f"{datetime(2026, 3, 8) + timedelta(minutes=minutes)}.{self.random.choice('001')}"
        return valid_ts if self.random.random() < 0.85 else self.pick(BAD_SCRAPE_TIMES)

    def key(self) -> str | None:
        return self.pick(
            [*(f"k{n}" for n in range(150)), *["test_id_1"] * 5, "K1", "k1 ", ""]
        )

    def tender(self) -> str | None:
        return self.pick([*(f"T{n}" for n in range(25)), ""])

    def award(self, key: str) -> dict:
        return award(
            key,
            tender_id=self.tender(),
            scraped_at=self.scraped_at(),
            tender_type=self.pick(["Open", "Single", "X"]),
            contract_date=self.time(),
            contract_value=self.pick(AMOUNTS),
            published_date=self.time(),
            tender_ref_no=self.pick(["R/1", "r-1", "R/2", "/"]),
            organisation_name=self.pick(BUYERS),
            tender_description=self.pick(TITLES),
            num_bids_received=self.pick(COUNTS),
            selected_bidders=self.pick(FIRMS),
            selected_bidder_address=self.pick(ADDRESSES),
            completion_period_days=self.pick(COUNTS),
            Remarks=self.pick(["", 'See "EMD": 5']),
            **{"Estimated Value (Rs.)": self.pick(AMOUNTS)},
        )

    def notice(self, key: str) -> dict:
        return notice(
            key,
            tender_id=self.tender(),
            scraped_at=self.scraped_at(),
            tender_reference_number=self.pick(["R 1", "R/2", ""]),
            tender_title=self.pick(TITLES),
            organisation_name=self.pick([*BUYERS, "Office West"]),
            product_category=self.pick(SECTORS),
            epublished_date=self.time(),
            bid_opening_date=self.time(),
            bid_submission_start_date=self.time(),
            bid_submission_end_date=self.time(),
            emd_amount=self.pick(AMOUNTS),
            tender_fee_amount=self.pick(AMOUNTS),
            location=self.pick(["Town", "Olvane", "Velmorra"]),
            contact_officer_name=self.pick(
                ["Ana Rel", "ana  rel", "Bo Kim", "Cy Ode", "?"]
            ),
            work_description=self.pick(TITLES),
            Covers=[{"Name": "Price", "EMD": "1"}],
        )

    def pages(self, make_page, count: int) -> list[dict]:
        pages = [
            make_page(key) for key in ["test_id_1", *(f"k{n}" for n in range(count))]
        ]
        for page, payload in zip(reversed(pages), BAD_JSON):
            page["details_json"] = payload
        return pages

    def listing(self) -> dict:
        tender_id = self.tender()
        return {
            "internal_id": self.key(),
            "tender_id": tender_id,
            "status": " cancelled" if tender_id == "T3" else self.pick(STATUSES),
            "organisation_name": self.pick(BUYERS),
            "title": self.pick(TITLES),
            "portal_type": self.pick(["state", "central"]),
            "e_published_date": self.time(),
            "bid_submission_closing_date": self.pick([portal_time(2021), self.time()]),
            "tender_opening_date": self.time(),
            "corrigendum_url": self.pick(["", "https://example.org/amend"]),
            "scraped_at": self.scraped_at(),
            "partition_id": self.pick(["0", "1", "2", ""]),
        }

    def award_listing(self) -> dict:
        return {
            "internal_id": self.key(),
            "portal_type": self.pick(["state", "central"]),
            "year": self.pick([2021, 2000, 2030, 2031, 0, 2**40]),
            "sl_no": self.pick(["12.", " 007", ""]),
            "aoc_date": self.time(),
            "closing_date": self.time(),
            "title": self.pick(TITLES),
            "tender_id": self.tender(),
            "org_name": self.pick(BUYERS),
        }

    def with_repeats(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + rows[:20] + rows[:5] * 4

    def exports(self) -> dict[str, list[dict]]:
        def make_jsonl(newline: str) -> bytes:
            lines = [
                *(json.dumps(self.listing()) for _ in range(8)),
                "",
                " ",
                "[1]",
                '{"title": 1',
            ]
            return newline.join(lines + lines[:1]).encode()

        files = {
            "a": make_jsonl("\n"),
            "b": make_jsonl("\r\n"),
            "c": make_jsonl("\n"),
            "d": b"",
            "e": make_jsonl("\n"),
        }
        checksums = {
            name: hashlib.sha256(content).hexdigest() for name, content in files.items()
        }
        manifest = [
            "stale  a",
            f" {checksums['a']}\ta resent\r",
            f"{checksums['b']}  b",
            f"{checksums['c'].upper()}  c",
            f"{checksums['d']} d",
            f"{checksums['e']} *e",
            "",
            checksums["a"],
        ]
        return {
            "export_files": [
                {"file_name": name, "content": raw} for name, raw in files.items()
            ],
            "checksum_lines": [
                {"line_no": 2 * n, "line_text": t} for n, t in enumerate(manifest)
            ],
        }


def write_edge_case_scrape(folder: Path, seed: int = 7) -> Path:
    generator = _EdgeCaseGenerator(seed)
    rescrapes = generator.with_repeats(generator.listing, 150)
    return write_scrape(
        folder,
        aoc_tenders=generator.with_repeats(generator.award_listing, 200),
        aoc_details=generator.pages(generator.award, 400),
        tenders=generator.with_repeats(generator.listing, 250),
        tender_details=generator.pages(generator.notice, 250),
        tender_rescrapes=[{"arrival_no": n, **row} for n, row in enumerate(rescrapes)],
        **generator.exports(),
    )
