"""Job plans: curation, checks, publishing, reports, audits and admission."""
