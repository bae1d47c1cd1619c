"""Model definitions and the jobs that compute, test and persist them."""
