"""Owner relations: contacts and companies from the CRM."""
