"""Queries over the course and the current state of contacts and tickets."""

from __future__ import annotations

from servicelens.operators import journeys
from servicelens.session import output_dir
from servicelens.sources.tables import read_table
from servicelens.sources.versions import merge_versions

TICKET_FACTS = ["updated_at", "created_at", "customer_id", "customer_tier", "issue_group", "priority", "channel", "status", "csat",
                "resolution_minutes", "reopened", "agent_id"]


def contact_episodes(spark, base_dir):
    return journeys.contact_episodes(read_table(spark, base_dir, "helpdesk_tickets"))


def ticket_lifecycle(spark, base_dir):
    return journeys.ticket_lifecycle(read_table(spark, base_dir, "ticket_events"))


def current_tickets(spark, base_dir, out_dir=None):
    """Merge the folder's tickets, which may hold several versions of each, into the stored table of current tickets."""
    out = out_dir or output_dir(spark, "current_tickets", base_dir)
    tickets = merge_versions(read_table(spark, base_dir, "helpdesk_tickets"), f"{out}/tickets", "ticket_id", TICKET_FACTS)
    return tickets.select("ticket_id", *TICKET_FACTS)
