"""Ownership decks, which record each owner's interest in a well."""
