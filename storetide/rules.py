"""Default business thresholds used across the library, in seconds."""

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400

# Session timeout: if a device goes undetected for longer than this, its next sighting starts a new visit.
VISIT_GAP = 300

# A visit of at most BOUNCE_STAY is a bounce; one of at least DEEP_STAY is a deep visit.
BOUNCE_STAY = 180
DEEP_STAY = 1200

# A sighting that takes longer than this to reach the server is late.
MAX_DELAY = 3600

# Probes upload at least hourly, so one that sends nothing for longer than this is considered offline.
MAX_SILENCE = 7200
