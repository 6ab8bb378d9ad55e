"""Video recommendations from ratings and watch history: training, evaluation, serving and baselines.

Ratings are ``(user_id, item_id, rating)`` rows. Every row counts as an observation, including duplicates.
"""
