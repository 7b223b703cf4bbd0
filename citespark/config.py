"""Settings that describe the home institution and the catalogue's conventions."""

from __future__ import annotations

from dataclasses import dataclass

# Catalogue institution ids of the home university and of its health system.
HOME_UNIVERSITY_ID = "https://ids.example.org/I4200000001"
HEALTH_SYSTEM_ID = "https://ids.example.org/I4200000002"
HOME_INSTITUTION_IDS = (HOME_UNIVERSITY_ID, HEALTH_SYSTEM_ID)

# Research-organisation id of the home university, used by the interactive filters.
HOME_ROR = "https://ror.example.org/0cald0r01"

# A work id is turned into a link to the catalogue's public explorer by swapping this prefix.
WORK_ID_PREFIX = "https://ids.example.org/"
EXPLORER_WORK_PREFIX = "https://explore.example.org/works/"

# School credited to authorships that only carry the health-system institution id.
HEALTH_SYSTEM_SCHOOL = "Medicine (unspecified)"


@dataclass(frozen=True)
class Institution:
    """The institution a report is about."""

    home_ids: tuple[str, ...] = HOME_INSTITUTION_IDS
    health_system_id: str = HEALTH_SYSTEM_ID
    rors: tuple[str, ...] = (HOME_ROR,)
    health_system_school: str = HEALTH_SYSTEM_SCHOOL


@dataclass(frozen=True)
class ReportWindow:
    """The rolling window unit reports cover: ``years`` calendar years ending at ``as_of_year``."""

    as_of_year: int = 2026
    years: int = 10

    @property
    def first_year(self) -> int:
        return self.as_of_year - self.years + 1
