"""Operators for preparing language-model training text: near duplicates, language, toxicity,
decontamination, page extraction, URL filters, licences, web archives and source mixing."""
