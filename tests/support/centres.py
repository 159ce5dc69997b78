"""Realistic centre records. All names and contact details are synthetic test data."""

import random


def make_valid_centre(rng: random.Random) -> dict:
    """Generate a valid centre; about a third share a generic name, email and coordinates."""

    def random_word() -> str:
        return "".join(rng.choice("bdfglmnrst") + rng.choice("aeiou") for _ in range(4))

    is_generic = rng.random() < 1 / 3
    return {
        "province_code": "06",
        "department_code": "06001",
        "province": "Belmarán",
        "department": "Abra" if is_generic else rng.choice(["Abra", "Ñandú", "Yermo"]),
        "centre_name": (
            "Centro Cultural" if is_generic else f"Teatro {random_word().title()}"
        ),
        "address": f"{random_word().title()} {rng.randrange(1, 4000)}",
        "storey": rng.choice([None, None, "1", "PB"]),
        "postcode": f"Z{rng.randrange(1000, 9999)}",
        "phone_area": str(rng.randrange(700, 999)),
        "phone": f"555-{rng.randrange(10_000):04}",
        "email_text": (
            "mesa@abra.example" if is_generic else f"{random_word()}@uno.example"
        ),
        "web": rng.choice([None, f"www.{random_word()}.example"]),
        "notes": rng.choice([None, None, None, f"Talleres de {random_word()}"]),
        "latitude": "-26.0000" if is_generic else f"{rng.uniform(-45, -25):.6f}",
        "longitude": "-68.2000" if is_generic else f"{rng.uniform(-70, -55):.6f}",
        "location_type": "Centroide" if is_generic else "Exacta",
        "data_source": "Guía municipal",
        "start_year": str(rng.randrange(1950, 2020)),
        "capacity": str(rng.randrange(20, 900)),
        "updated_year": "2022",
    }
