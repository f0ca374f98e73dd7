"""Whole analyses composed from the operators: incidence, drug-outcome screen, batch reports."""
