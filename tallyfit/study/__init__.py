"""A study of attitudes to parents' full-time work, built from the library's operators.

``coding`` defines the variables and models. ``analysis`` runs the study for one country, and
``archive`` runs it for all countries and for delivered files. ``fieldwork`` updates its tables with
streaming jobs, ``respondents`` builds one row per person, and ``missing_answers`` reports why
answers are missing.
"""
