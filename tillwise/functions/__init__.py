"""Column-level building blocks: contacts, dates, money and text."""
