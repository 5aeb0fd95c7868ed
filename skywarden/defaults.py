"""Default instants used when a caller gives none.

The insight jobs are parameterised by ``as_of`` (the instant that
"now" stands for) and the planning jobs by ``run_at`` (the ingest run being
planned). Passing the instant explicitly keeps results reproducible; these
defaults describe the landed sample the jobs are usually pointed at: the
first pending ingest run and the last one.
"""

# Instant an insight is computed for when none is given (UTC).
AS_OF = "2024-03-06 12:00:00"

# Ingest run planned or merged when none is given (UTC).
RUN_AT = "2024-03-04 12:00:00"

# Base URL of the weather API the fetch jobs call.
API_BASE = "https://wx-api.example.test"
