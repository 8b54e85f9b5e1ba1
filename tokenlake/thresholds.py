"""The thresholds of the usage analysis, stated once.

Operators take each as a keyword argument; these are the defaults.
"""

# A turn is significant above this many tokens of context; only such turns can
# miss the cache, and a miss is under this percent of the context read from cache.
MIN_CONTEXT = 5000
MISS_PCT = 20

# Session peak limits in tokens: "warning" above the first, "danger" above the second.
OVERSIZE_LIMITS = (200_000, 400_000)

# Extra tokens per cache miss, as a share of the mean session peak.
MISS_WASTE_FACTOR = 0.9

# Advice rules: mean peak in K, hit rate in %, misses in % of turns, waste in K,
# output over uncached input.
RULE_LARGE_CONTEXT_K = 200
RULE_MIN_HIT_PCT = 90
RULE_MAX_MISS_PCT = 5
RULE_WASTE_LIMIT_K = 1000
RULE_VERBOSE_RATIO = 0.3

# Prompt-cache lifetime in seconds, the context window and the share of it
# that marks a wrap-up point, and the rate-limit block length in hours.
CACHE_TTL_S = 300
WRAPUP_WINDOW = 1_000_000
WRAPUP_PCT = 40
BLOCK_HOURS = 5

# Report look-back in days, sessions in the top list, files with growth
# curves, and bins of the peak histogram.
REPORT_DAYS = 7
TOP_SESSIONS = 3
TOP_GROWTH_CURVES = 10
HISTOGRAM_BINS = 20
