"""A small synthetic league in which driver pace determines the positions, giving models a signal to learn.

Some laps have a null time, team or driver, some results have no valid position, some rows are duplicated, and
the last season introduces a new driver in a new team.
"""

import random
from itertools import product

from polewright.columns import SESSION_TYPES
from tests import sample

EVENTS = list(product((1, 2, 3, 4), range(2020, 2026), (1, 2, 9, 16, 24)))
DRIVER_CODES = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    sample.SPECIAL_CHARS_NAME,
    sample.COMPOSED,
    sample.DECOMPOSED,
    *"HIJKLMN",
]


def write_tables(folder):
    rng = random.Random(0)

    def inject_missing(value, missing_value=None):
        return value if rng.random() > 0.04 else missing_value

    loads, laps, results = [], [], []
    for event in EVENTS:
        entrants = [
            (code, f"Team {(index + event[1] % 2) // 2}")
            for index, code in enumerate(DRIVER_CODES)
        ]
        if event[1] == 2025:
            entrants[7] = ("NEW", "Newcomers")
        pace = {
            entrant: 70_000 + 900 * event[2] + 150 * index + rng.gauss(0, 200)
            for index, entrant in enumerate(entrants)
        }
        for session in ((*event, session_type) for session_type in SESSION_TYPES):
            lap_times = {
                entrant: round(pace[entrant] + rng.gauss(0, 60)) for entrant in entrants
            }
            loads.append(
                (len(loads), *session, inject_missing(True, False), sample.at(), None)
            )
            laps += sample.laps(
                session,
                *(
                    tuple(map(inject_missing, (*entrant, time)))
                    for entrant, time in lap_times.items()
                ),
            )
            ranking = enumerate(sorted(lap_times, key=lap_times.get), 1)
            results += sample.make_results(
                session,
                *(
                    (*entrant, inject_missing(float(position), sample.NAN))
                    for position, entrant in ranking
                ),
            )
    return sample.write_tables(
        folder,
        event_schedule=[(*event, None, None, None) for event in EVENTS],
        session_loads=loads,
        laps=laps + laps[::50],
        session_results=results + results[::50],
    )
