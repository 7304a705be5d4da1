"""Job market analytics: roles, companies, locations, skills and salaries."""
