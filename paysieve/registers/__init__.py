"""Master data reports and audits for users, companies and stored payment methods."""
