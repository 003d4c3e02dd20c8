"""Entitlement audits over an exported catalog and its history of grants and revokes."""

from rowsteward.plans.access.audits import (
    access_effective_privileges,
    access_net_grants,
    access_role_closure,
    access_role_directory,
    access_wildcard_gaps,
)
from rowsteward.plans.access.retirement import access_retire_dormant_roles
from rowsteward.plans.access.streams import stream_role_memberships

__all__ = [
    "access_effective_privileges",
    "access_net_grants",
    "access_retire_dormant_roles",
    "access_role_closure",
    "access_role_directory",
    "access_wildcard_gaps",
    "stream_role_memberships",
]
