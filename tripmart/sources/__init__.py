"""Inputs and stored layers: landing listings, trip file layouts, the raw
table with its load history, the lookups and the publisher's calendar."""
