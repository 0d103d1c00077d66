"""carelake: Spark DataFrame jobs for a home-care marketplace.

Reports, views, lookups, validation and set-at-a-time change jobs over the
marketplace's users, caregivers, members, addresses, jobs, applications and
appointments.
"""

from carelake.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
