"""Role membership and role-based access control."""
