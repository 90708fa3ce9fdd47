"""Laws of the timeline on generated, well-formed intervals, checked by brute force."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stepflow.functions import CATEGORIES
from stepflow.plans import rates as R
from stepflow.sources.events import TIMELINE_INPUT_SCHEMA

BASE = dt.datetime(2150, 3, 1)
ORDER_CATEGORIES = ["01-Drips", "02-Fluids (Crystalloids)", "03-IV Fluid Bolus", "15-Supplements", "90-Other"]
CATEGORY = {"01-Drips": "drips", "02-Fluids (Crystalloids)": "crystalloids", "03-IV Fluid Bolus": "bolus",
            "15-Supplements": "supplements", "90-Other": "enteral_nutrition"}

interval = st.tuples(
    st.integers(1, 3),                      # stay
    st.integers(0, 4 * 24 * 60),            # start minute (spans several day chunks)
    st.integers(0, 36 * 60),                # length in minutes
    st.sampled_from([0.25 * k for k in range(1, 400)]),
    st.sampled_from(["mL/hour", "mL/min"]),
    st.sampled_from(ORDER_CATEGORIES),
)


def _rows(spec):
    out = []
    for stay, start, length, rate, unit, cat in spec:
        s = BASE + dt.timedelta(minutes=start)
        out.append((1, 1, stay, s, s + dt.timedelta(minutes=length), 1, 1.0, "ml", rate, unit, cat, "Continuous"))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, min_size=1, max_size=25))
def test_closed_form_and_volume_conservation(spark, spec):
    rows = _rows(spec)
    events = spark.createDataFrame(rows, TIMELINE_INPUT_SCHEMA)
    rates = R.fluid_rates(events, chunk_minutes=24 * 60).collect()
    amounts = R.fluid_amounts(events, chunk_minutes=24 * 60).collect()

    by_stay = defaultdict(list)
    for r in rows:
        by_stay[r[2]].append(r)
    for stay, ivs in by_stay.items():
        seg = [r for r in rates if r.stay_id == stay]
        units_at = defaultdict(set)
        for iv in ivs:
            units_at[iv[3]].add(iv[9])
            units_at[iv[4]].add(iv[9])
        # One row per distinct (instant, unit); exactly one open-ended row.
        assert len(seg) == sum(len(u) for u in units_at.values())
        assert sum(1 for r in seg if r.endtime is None) == 1
        for r in seg:
            for c in CATEGORIES:
                want = sum(iv[8] for iv in ivs if CATEGORY[iv[10]] == c and iv[3] <= r.starttime < iv[4])
                assert abs(r[c] - want) <= 1e-9
                assert r[c] >= -1e-9
            assert abs(r.total_rate - sum(r[c] for c in CATEGORIES)) <= 1e-9
        # Positive-length segments tile the span from the first to the last instant.
        spans = sorted((r.starttime, r.endtime) for r in seg if r.endtime is not None and r.endtime > r.starttime)
        instants = sorted(units_at)
        if len(instants) > 1:
            assert spans[0][0] == instants[0] and spans[-1][1] == instants[-1]
            assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        # Volume is conserved per category.
        for c in CATEGORIES:
            got = sum(a[c] for a in amounts if a.stay_id == stay and a[c] is not None)
            want = sum(iv[8] * (iv[4] - iv[3]).total_seconds() / 3600 for iv in ivs if CATEGORY[iv[10]] == c)
            assert abs(got - want) <= 1e-6 * max(1.0, abs(want))
