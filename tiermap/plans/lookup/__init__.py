"""Provider lookups in the places service: requests, responses, ratings, details and their audits."""
