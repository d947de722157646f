"""LLM curation: prompt generation, response parsing, curated tables and answer evaluation."""
