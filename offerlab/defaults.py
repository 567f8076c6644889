"""Business defaults shared by all jobs."""

# The account id that feeds use for purchases without a cardholder.
PLACEHOLDER_USER_ID = 0

OFFERS_PER_USER = 10

# Candidate ranks (latent factor counts) for the rank search, and the rank of the stored serving model.
RANKS = (8, 10, 12)
SERVING_RANK = 8

ITERATIONS = 10
VALIDATION_FRACTION = 0.05
SEED = 0
